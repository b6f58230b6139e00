"""Connected components of a link table, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idsift.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable value for every value in ``links`` (``a``, ``b``): ``node``, ``component``.

    Values may be of any type that Spark orders, structs included, but not NULL. Each round points
    every node's larger neighbours at its smallest one, then its neighbours that are not larger,
    until nothing changes. The number of rounds grows with the logarithm of the longest chain, and
    no node's neighbours are gathered in one place.
    """
    edges = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        large = large.filter("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(lowest, "a").select(F.greatest("b", "_least").alias("x"), "_least", "a")
        small = small.select("x", "_least").unionByName(small.select(F.col("a").alias("x"), "_least"))
        edges = saved(small.filter("x <> _least").select(F.col("x").alias("a"), F.col("_least").alias("b")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
