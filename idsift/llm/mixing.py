"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key scaled by its quality weight (Efraimidis-Spirakis), so
that taking documents in key order is a weighted sample. A source's target is met by whole
epochs over all of its documents first, then by the documents with the smallest keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idsift.llm.tables import small_side, uniform
from idsift.session import saved

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one bucket of a source's key range holds on average.
BUCKET_DOCS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Share the words of all sources by weight: ``source``, ``docs``, ``source_size``, ``target``.

    ``totals`` has one row per source (``source``, ``docs``, ``source_size``). Sources in code
    point order, null last, take ``weights`` in turn. No target exceeds ``max_epochs`` times its
    source; what is above is shared again by weight. Sorted by the share at which a source is
    full, the full ones come first, so running sums find them without iterating.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = Window.orderBy((F.col("_cap") / F.col("_weight")).asc(), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, onwards = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    return (
        totals.withColumn("_turn", (F.row_number().over(by_name) - 1) % len(weights))
        .withColumn("_weight", F.get(cycle, F.col("_turn")))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_all", F.sum("source_size").over(everything).cast("double"))
        .withColumn("_level", (F.col("_all") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(onwards))
        .withColumn("_full", F.col("_level") * F.col("_weight") >= F.col("_cap"))
        .withColumn("_level", F.max(F.when(~F.col("_full"), F.col("_level"))).over(everything))
        .withColumn("target", F.when(F.col("_full"), F.col("_cap")).otherwise(F.least("_cap", F.col("_level") * F.col("_weight"))))
        .select("source", "docs", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words) and ``weight`` (quality; null, zero and
    negative count as 1); other columns are ignored. Returns one row per input row with
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    (``copies * size``).

    A source's null name is a source of its own. Rows that repeat a ``doc_id`` in a source share
    its key, so they are taken or left together. An empty table gives an empty result. The words
    taken differ from the target by less than the best fitting document left over.
    """
    weight = F.coalesce(F.when(F.col("weight") > 0, F.col("weight").cast("double")), F.lit(1.0))
    slim = saved(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.coalesce("size", F.lit(0)).cast("long").alias("size"),
            (-F.log(uniform(seed, F.col("doc_id"))) / weight).alias("_key"),
        ),
        "mix-documents",
    )
    totals = slim.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("source_size"))
    plan = saved(
        source_targets(totals, weights, max_epochs)
        .withColumn("_epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .withColumn("_buckets", F.ceil(F.col("docs") / BUCKET_DOCS)),
        "mix-sources",
    )
    place = F.least(F.floor((1 - F.exp(-F.col("_key"))) * F.col("_buckets")), F.col("_buckets") - 1)
    keyed = _with_source(slim, plan).withColumn("_bucket", place).withColumn("_order", F.struct("_key", "doc_id"))

    # The bucket in which a source's rest runs out.
    upto = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    edge = saved(
        keyed.groupBy("source", "_bucket")
        .agg(F.sum("size").alias("_sum"), F.first("_rest").alias("_rest"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(upto), F.lit(0)))
        .filter(F.col("_before") <= F.col("_rest"))
        .groupBy("source")
        .agg(F.max(F.struct("_bucket", "_before")).alias("_edge"))
        .select("source", F.col("_edge._bucket").alias("_last"), F.col("_edge._before").alias("_before")),
        "mix-edges",
    )
    at_edge = _with_source(keyed, edge)
    running = Window.partitionBy("source").orderBy("_order")
    cut = saved(
        at_edge.filter(F.col("_bucket") == F.col("_last"))
        .withColumn("_sum", F.col("_before") + F.sum("size").over(running))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("_sum") <= F.col("_rest"), F.col("_order"))).alias("_cut"),
            F.max(F.when(F.col("_sum") <= F.col("_rest"), F.col("_sum"))).alias("_taken"),
            F.first("_before").alias("_least"),
            F.first("_rest").alias("_due"),
        )
        .select("source", "_cut", (F.col("_due") - F.coalesce("_taken", "_least")).alias("_left")),
        "mix-cuts",
    )
    chosen = (F.col("_bucket") < F.col("_last")) | (
        (F.col("_bucket") == F.col("_last")) & F.coalesce(F.col("_order") <= F.col("_cut"), F.lit(False))
    )
    decided = _with_source(at_edge, cut).withColumn("_chosen", chosen)
    # One more document: the one whose size comes closest to what is still due.
    off = F.abs(F.col("size") - F.col("_left"))
    closing = saved(
        decided.filter(~F.col("_chosen") & (off < F.col("_left")))
        .groupBy("source")
        .agg(F.min(F.struct(off.alias("off"), F.col("_order").alias("order"))).alias("_best"))
        .select("source", F.col("_best.order").alias("_closing")),
        "mix-closing",
    )
    extra = F.col("_chosen") | F.coalesce(F.col("_order") == F.col("_closing"), F.lit(False))
    copies = (F.col("_epochs") + extra.cast("long")).cast("long")
    return _with_source(decided, closing, "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    side = per_source.withColumnRenamed("source", "_source")
    return rows.join(small_side(side), rows["source"].eqNullSafe(side["_source"]), how).drop("_source")
