"""Prepare a training corpus: from raw documents to shards of a clean, mixed text collection.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and returns a
DataFrame, which is written as Parquet and read again as the next step's ``docs``. All but the
last return the columns of ``docs``. Other columns than ``doc_id``, ``text``, ``lang`` and
``source`` pass through unchanged. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idsift.llm.decontamination import decontaminate, words_of
from idsift.llm.jaccard import similar_documents
from idsift.llm.jobs import with_quality
from idsift.llm.languages import UNKNOWN, label_languages, learn_languages
from idsift.llm.mixing import mix_sources
from idsift.llm.sharding import assign_shards
from idsift.llm.tables import read_table
from idsift.session import saved, ship_package

#: Words of the shortest benchmark item for which a document is left out; shorter ones occur in any text.
LEAST_ITEM_WORDS = 8


def keyed(docs: DataFrame) -> DataFrame:
    """``row`` (the whole input row), ``text`` and ``key``, which tells rows apart that share a ``doc_id`` or have none.

    In one struct, columns of any name pass through. Keys are ordered by ``doc_id``.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    return docs.select(F.struct("*").alias("row"), "text", key.alias("key"))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in no known language: null texts and texts without letters.

    Without a single labelled document, no language is known and every document stays.
    """
    ship_package(spark)
    model = learn_languages(docs)
    if not model.languages:
        return docs
    return label_languages(keyed(docs), model, carry="row").filter(F.col("lang_pred") != UNKNOWN).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near copies.

    Near copies share four fifths of their five-word shingles. Different
    texts with the same ``doc_id`` are judged each by itself. Rows without a ``doc_id`` all stay.
    """
    ship_package(spark)
    known = keyed(docs.filter("doc_id is not null"))
    groups = similar_documents(known.select(F.col("key").alias("doc_id"), "text"), length=5, percent=80)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("key"))
    kept = known.join(first, "key", "left_semi").dropDuplicates(["key"])
    return kept.select("row.*").unionByName(docs.filter("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a ten-word passage of a benchmark item.

    An item of eight or nine words counts as a whole. Shorter items leave out nothing.
    """
    items = read_table(spark, sf_dir, "benchmark").filter(F.size(words_of(F.col("text"))) >= LEAST_ITEM_WORDS)
    rows = keyed(docs)
    found = decontaminate(rows.select(F.col("key").alias("doc_id"), "text"), items).filter("contaminated")
    return rows.join(found.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources to their target weights; a document taken twice becomes two rows."""
    sized = with_quality(docs, read_table(spark, sf_dir, "labels"))
    taken = mix_sources(sized).filter("copies > 0").dropDuplicates(["doc_id"]).select("doc_id", F.col("copies").cast("int").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    both = rows.join(taken, rows["id"].eqNullSafe(taken["doc_id"]))
    return both.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` (0 to 23) and ``slot`` to every row, equal texts together; replaces such columns."""
    links = docs.select("doc_id", F.md5("text").alias("link"))
    placed = saved(assign_shards(links).select("doc_id", "copy", "shard", "slot"), "corpus-shards")
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.md5("text")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("row"), F.col("doc_id").alias("id"), copy.alias("of"))
    same = rows["id"].eqNullSafe(placed["doc_id"]) & (rows["of"] == placed["copy"])
    return rows.join(placed, same).select("row.*", "shard", "slot")


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
