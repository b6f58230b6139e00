"""Find and remove benchmark passages in training documents, with built-in functions only.

A passage is a window of ten consecutive words of a benchmark item, compared without regard to
ASCII case. Any document part that equals a window fully covers one block of half its length at
a multiple of that length. So a document looks up only its non-overlapping blocks in a broadcast
set of benchmark n-grams, and whole windows are compared around the blocks that match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idsift.llm.tables import BROADCAST_ROWS, small_side
from idsift.session import saved

#: Letters, digits and everything outside ASCII, before and after lower-casing.
CASED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: What may stand between two words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
WINDOW_WORDS = 10


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; null stays null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(CASED_WORD), F.lit(0))


def _grams(words: Column, length: int) -> Column:
    """(size, start, gram) of the runs of ``length`` words that follow each other without overlap."""
    last = F.size(words) - length + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(length))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts, lambda i: F.struct(F.lit(length).alias("size"), i.alias("start"), F.xxhash64(F.slice(words, i, length)).alias("gram"))
    )


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows: ``item_id``, ``length`` and ``window`` (its words joined by a space).

    An item of fewer than ``window`` words is one window; an item without words has none.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (
        items.select("item_id", length.alias("length"), "words", F.explode(starts).alias("start"))
        .select("item_id", "length", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("window"))
        .distinct()
    )


def passage_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Where saved ``windows`` occur in ``docs``: ``doc_id``, ``start`` (word, from 1), ``length``, ``window``.

    One scan of the documents serves all window lengths. A benchmark above the broadcast bound is
    cut into slices, with a scan for each.
    """
    texts = windows.select("length", "window").distinct()
    counts = {row["length"]: row["count"] for row in texts.groupBy("length").count().collect()}  # one row per window length
    slices = sum(counts.values()) * (WINDOW_WORDS + 1) // BROADCAST_ROWS + 1
    found = docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit("").alias("window")).limit(0)
    for part in range(slices if counts else 0):
        some = texts if slices == 1 else texts.filter(F.pmod(F.xxhash64("window"), F.lit(slices)) == part)
        found = found.unionAll(_scan(docs, some, sorted(counts)))
    return found.distinct()


def _scan(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    size = F.floor((F.col("length") + 1) / 2).cast("int")
    parts, places = F.split("window", " "), F.sequence(F.lit(1), F.col("length") - size + 1)
    grams = windows.select(size.alias("size"), F.explode(F.transform(places, lambda i: F.xxhash64(F.slice(parts, i, size)))).alias("gram"))
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    blocks = F.explode(F.concat(*[_grams(F.col("words"), n) for n in sorted({(n + 1) // 2 for n in lengths})]))
    near = words.select("doc_id", blocks.alias("at")).select("doc_id", "at.*").join(F.broadcast(grams.distinct()), ["size", "gram"], "left_semi")
    # Only texts with a matching block are read again, and their words stay in place.
    held = saved(near.groupBy("doc_id").agg(F.collect_set(F.struct("size", "start")).alias("near")), "benchmark-blocks")
    held = small_side(held.withColumnRenamed("doc_id", "_id"))
    again = docs.join(held, docs["doc_id"].eqNullSafe(held["_id"])).select("doc_id", "near", words_of(F.col("text")).alias("words"))
    found = F.explode(F.concat(*[_windows_near(n) for n in lengths]))
    return again.select("doc_id", found.alias("at")).select("doc_id", "at.*").join(F.broadcast(windows), ["length", "window"], "left_semi").select(
        "doc_id", "start", "length", "window"
    )


def _windows_near(length: int) -> Column:
    """(start, length, window) of every run of ``length`` ``words`` that holds one of the blocks in ``near``."""
    block, none = (length + 1) // 2, F.array().cast("array<int>")

    def starts(at: Column) -> Column:
        first = F.greatest(F.lit(1), at["start"] - (length - block))
        until = F.least(at["start"], F.size("words") - length + 1)
        return F.when(first <= until, F.sequence(first, until)).otherwise(none)

    own = F.filter("near", lambda at: at["size"] == block)
    window = lambda i: F.array_join(F.slice("words", i, length), " ")
    return F.transform(
        F.array_distinct(F.flatten(F.transform(own, starts))), lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"), window(i).alias("window"))
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Report benchmark passages per document.

    Returns for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``, ``n_hit``
    (words inside an occurring window), ``n_items``, ``item_ids`` (as sorted strings), ``hits``
    (sorted word numbers, from 1) and ``contaminated``. A null text has no words. Rows that
    repeat a ``doc_id``, or have none, share their hits. Benchmark rows without an ``item_id`` count as hits but
    aren't listed. Empty tables give no hits.
    """
    windows = saved(benchmark_windows(benchmark, window), "benchmark-windows")
    hits = saved(passage_hits(docs, windows), "benchmark-hits")
    covered = (
        hits.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("word")).alias("hits"))
    )
    items = (
        hits.select("doc_id", "window")
        .distinct()
        .join(windows.select("window", F.col("item_id").cast("string").alias("item")), "window")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("item")).alias("item_ids"))
    )
    items = items.withColumnRenamed("doc_id", "_of")
    found = covered.join(items, covered["doc_id"].eqNullSafe(items["_of"])).drop("_of").withColumnRenamed("doc_id", "_id")
    counted = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(CASED_WORD)), F.lit(0)).cast("long").alias("n_words"))
    hit = F.coalesce(F.size("hits"), F.lit(0))
    return counted.join(found, counted["doc_id"].eqNullSafe(found["_id"]), "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("hits").isNull(), 0).otherwise(hit).cast("long").alias("n_hit"),
        F.when(F.col("item_ids").isNull(), 0).otherwise(F.size("item_ids")).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.col("hits").isNotNull().alias("contaminated"),
    )


def without_words(text: Column, hits: Column) -> Column:
    """Remove the words numbered in ``hits`` from a text, each with the marks and spaces after it."""
    pieces = F.regexp_extract_all(text, F.lit(f"{CASED_WORD}{BETWEEN}"), F.lit(0))
    lead = F.regexp_extract(text, f"^{BETWEEN}", 0)
    kept = F.filter(pieces, lambda piece, i: ~F.array_contains(hits, (i + 1).cast("int")))
    return F.concat(lead, F.array_join(kept, ""))
