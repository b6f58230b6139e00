"""Corpus jobs over a folder of tables: ``documents``, ``benchmark``, ``pages`` and ``embeddings``.

Each takes ``(spark, tables_dir)`` and reports the decisions of one operator for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.llm.archives import archive_pages
from idsift.llm.decontamination import decontaminate
from idsift.llm.extraction import extract_main_text
from idsift.llm.jaccard import similar_documents
from idsift.llm.languages import label_languages, learn_languages
from idsift.llm.mixing import mix_sources, word_count
from idsift.llm.neighbours import near_duplicate_vectors
from idsift.llm.repeats import remove_repeats
from idsift.llm.sharding import assign_shards
from idsift.llm.tables import read_table
from idsift.llm.token_counts import context_limits, read_ranks, token_lengths
from idsift.session import ship_package


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item, and the items."""
    found = decontaminate(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    ship_package(spark)
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def token_limits(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents that fit, and tokens that stay, at every context limit.

    ``vocabulary`` is a file of byte-pair ranks, by default that of GPT-2 in ``TOKENIZER_DIR``.
    """
    ship_package(spark)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return context_limits(token_lengths(read_table(spark, tables_dir, "documents"), read_ranks(vocabulary)))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, and list the records that the archives hold."""
    ship_package(spark)
    return archive_pages(read_table(spark, tables_dir, "pages"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of one label, at a cosine of 0.93 or more."""
    ship_package(spark)
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the documents to 24 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.md5("text").alias("link"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(rows, shards=24).select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once, and report what is left."""
    ship_package(spark)
    kept = remove_repeats(read_table(spark, tables_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent or more."""
    ship_package(spark)
    return similar_documents(read_table(spark, tables_dir, "documents"), length=4, percent=85)


def held_out(doc_id: Column) -> Column:
    """Marks the quarter of the documents from which nothing is learned."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    return label_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` as :func:`mix_sources` takes them: good documents weigh double, bad ones half."""
    rated = labels.groupBy("doc_id").agg(F.max("quality").alias("_quality"))
    weight = F.when(F.col("_quality") > 0, 2.0).when(F.col("_quality") == 0, 0.5).otherwise(1.0)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return sized.join(rated, "doc_id", "left").select("doc_id", "source", "size", weight.alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights of 5, 2 and 1."""
    docs = with_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return mix_sources(docs, weights=(5, 2, 1), max_epochs=3).select("doc_id", "size", "source_size", "target", "taken")
