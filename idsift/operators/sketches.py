"""Bounded-memory estimates: distinct neighbours, count quantiles and heavy-hitter sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idsift.operators.graph import count_neighbours_of_types, edges_of_type


def approx_distinct_neighbours(edges: DataFrame, id_type: str, lg_k: int = 12) -> DataFrame:
    """HyperLogLog estimate of each source's distinct (neighbour_id, neighbour_id_type) pairs.

    Uses Spark's DataSketches HLL: a sketch starts as a short exact list of hashed values and
    only grows to ``2^lg_k`` registers for sources with many neighbours, so the memory per
    source follows its own cardinality. ``lg_k`` 12 gives about 1.6 % standard error at high
    cardinality; small counts are exact.
    """
    pair = F.when(F.col("neighbour_id").isNotNull(), F.xxhash64("neighbour_id", "neighbour_id_type"))
    sketches = (
        edges_of_type(edges, id_type)
        .groupBy("id", "id_type")
        .agg(F.hll_sketch_agg(pair, lg_k).alias("__sketch"))
    )
    return sketches.select(
        "id", "id_type", F.coalesce(F.hll_sketch_estimate("__sketch"), F.lit(0)).cast("long").alias("approx_neighbours")
    )


def approx_count_quantiles(
    edges: DataFrame,
    id_types: tuple[str, ...],
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Quantiles of the link count per type from a Greenwald-Khanna summary.

    The rank error is at most ``N / accuracy``; the summary size depends on ``accuracy``,
    not on ``N``.
    """
    counts = count_neighbours_of_types(edges, id_types)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_type = counts.groupBy("id_type").agg(
        F.percentile_approx("neighbours_number", qs, accuracy).alias("values")
    )
    return per_type.select(
        "id_type",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z"),
    ).select("id_type", F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"))


def approx_top_hubs(edges: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sources holding at least ``min_share`` of all rows with a non-NULL id, in one pass.

    A frequent-items sketch tracks enough keys for an error far below ``min_share / 4``. Keys are
    reported when their estimate reaches ``0.75 * min_share``, which returns every key at or above
    ``min_share`` and none below half of it. The smallest ``min_share`` is one in 31,250.
    """
    tracked = math.ceil(32 / min_share)
    if tracked > 1_000_000:
        raise ValueError(f"min_share must be at least {32 / 1_000_000}, got {min_share}")
    # A key as text, in which a NULL type differs from every type.
    key = F.to_json(F.struct("id", "id_type"))
    top = f"approx_top_k(hub, {math.ceil(1 / (0.75 * min_share))}, {tracked})"
    found = edges.where(F.col("id").isNotNull()).select(key.alias("hub")).agg(F.expr(top).alias("top"), F.count(F.lit(1)).alias("n"))
    hub = F.from_json("hub.item", "id string, id_type string")
    return (
        found.select("n", F.explode("top").alias("hub"))
        .select(hub.alias("key"), F.col("hub.count").alias("approx_rows"), "n")
        .where(F.col("approx_rows") >= F.lit(0.75 * min_share) * F.col("n"))
        .select("key.id", "key.id_type", "approx_rows", (F.col("approx_rows") / F.col("n")).alias("share"))
    )
