"""Count tokens, and answer questions on context limits from one exact histogram of lengths.

Documents are encoded once and only counted by encoded length. Sums over the histogram from the
longest length down then tell, for every limit, how many documents fit and how many tokens stay
when longer ones are cut.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idsift.session import saved

#: How texts are split before byte pairs are merged: contractions, letters, digits, marks, spaces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What the pattern above takes as white space.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space from this length on is cut out before texts are split: splitting fails near a million.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(f"(?<![{SPACES}])[{SPACES}]{{{LONG_SPACE},}}")
#: Lengths that one task sums up in order.
BLOCK = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a byte-pair vocabulary: lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def count_tokens(text: str, encoding: tiktoken.Encoding, spaces: tiktoken.Encoding) -> int:
    """Tokens of a text that ``encoding`` splits by ``PIECES``; ``spaces`` takes white space as one piece."""
    if len(text) < LONG_SPACE:
        return len(encoding.encode_ordinary(text))
    tokens = at = 0
    for run in _LONG_SPACE.finditer(text):
        # The last character before a word is split off: a space goes with the word.
        end = run.end() - (run.end() < len(text))
        tokens += len(encoding.encode_ordinary(text[at : run.start()])) + len(spaces.encode_ordinary(text[run.start() : end]))
        at = end
    return tokens + len(encoding.encode_ordinary(text[at:]))


def token_lengths(docs: DataFrame, ranks: dict[bytes, int], pieces: str = PIECES) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``); 0 for null.

    White space of any length is counted with the default ``pieces``; other patterns get whole texts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = docs.select("doc_id").schema.add("n_tokens", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("vocabulary", pat_str=pieces, mergeable_ranks=sent.value, special_tokens={})
        spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=sent.value, special_tokens={})

        def count(text: str) -> int:
            return count_tokens(text, encoding, spaces) if pieces == PIECES else len(encoding.encode_ordinary(text))

        for batch in batches:
            lengths = [count(text.as_py()) if text.is_valid else 0 for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64())], names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def context_limits(lengths: DataFrame) -> DataFrame:
    """What every possible context limit means for documents of the given ``n_tokens``.

    One row per occurring length, taken as the limit: ``context_limit``, ``n_docs`` of that
    length, ``docs_within`` the limit, ``share_within`` (the quantile at which the limit lies),
    ``docs_cut``, ``tokens_kept`` if longer documents are cut at the limit and ``tokens_total``.
    Between two lengths, the tokens kept grow by ``docs_cut`` of the lower one for each token.
    Null lengths count as 0. An empty table gives an empty result.
    """
    length = F.coalesce("n_tokens", F.lit(0)).cast("long")
    # Both uses below read the saved histogram, so the texts are encoded once.
    histogram = saved(lengths.groupBy(length.alias("context_limit")).agg(F.count(F.lit(1)).alias("n_docs")), "token-histogram")
    histogram = histogram.withColumn("_tokens", F.col("context_limit") * F.col("n_docs")).withColumn("_block", F.floor(F.col("context_limit") / BLOCK))
    longer = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (
        histogram.groupBy("_block")
        .agg(F.sum("n_docs").alias("_docs"), F.sum("_tokens").alias("_sum"))
        .select(
            "_block",
            F.coalesce(F.sum("_docs").over(longer), F.lit(0)).alias("_docs_above"),
            F.coalesce(F.sum("_sum").over(longer), F.lit(0)).alias("_tokens_above"),
            F.sum("_docs").over(everything).alias("_all_docs"),
            F.sum("_sum").over(everything).alias("tokens_total"),
        )
    )
    above = Window.partitionBy("_block").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    cut = F.col("_docs_above") + F.coalesce(F.sum("n_docs").over(above), F.lit(0))
    lost = F.col("_tokens_above") + F.coalesce(F.sum("_tokens").over(above), F.lit(0))
    return (
        histogram.join(blocks, "_block")
        .withColumn("docs_cut", cut)
        .withColumn("_above", lost)
        .select(
            "context_limit",
            "n_docs",
            (F.col("_all_docs") - F.col("docs_cut")).alias("docs_within"),
            ((F.col("_all_docs") - F.col("docs_cut")) / F.col("_all_docs")).alias("share_within"),
            "docs_cut",
            (F.col("tokens_total") - F.col("_above") + F.col("docs_cut") * F.col("context_limit")).alias("tokens_kept"),
            "tokens_total",
        )
    )
