"""Request activity per identifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idsift.operators.lookup import unique_requests

MICROS_PER_HOUR = 3_600_000_000


def request_velocity(requests: DataFrame, burst: int = 5) -> DataFrame:
    """Distinct requests per (id, id_type, channel, UTC hour); ``is_burst`` marks hours with at
    least ``burst`` requests from one identifier on one channel."""
    reqs = unique_requests(requests, ["request_id", "id", "id_type", "channel", "requested_at"])
    hour = F.timestamp_micros(
        F.floor(F.unix_micros("requested_at") / F.lit(MICROS_PER_HOUR)).cast("long") * F.lit(MICROS_PER_HOUR)
    )
    counted = (
        reqs.where(F.col("id").isNotNull())
        .groupBy("id", "id_type", "channel", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return counted.withColumn("is_burst", F.col("requests") >= F.lit(int(burst)))


def identifier_bursts(requests: DataFrame, burst: int = 5) -> DataFrame:
    """Per exact (id, id_type), neither NULL: distinct requests, bursts and the busiest hour's requests.

    A burst is an hour of :func:`request_velocity` with at least ``burst`` requests on one channel.
    """
    return (
        request_velocity(requests.where(F.col("id_type").isNotNull()), burst)
        .groupBy("id", "id_type")
        .agg(F.sum("requests").alias("requests"), F.count_if("is_burst").alias("bursts"), F.max("requests").alias("peak"))
    )


def with_pace(requests: DataFrame, fresh: Column) -> DataFrame:
    """Keep the rows that ``fresh`` marks and add ``recent``: the identifier's pace at each request.

    It is 1 plus the requests, fresh or not, with the same (id, id_type) made earlier by at most an
    hour. It is NULL when either is NULL, and 1 without a time. ``requests`` has one row per request.
    Each request goes to the window of its hour and to the next one, so the requests of a hot
    identifier are split by hour.
    """
    rows = requests.withColumns({"_fresh": fresh, "_at": F.unix_micros("requested_at")})
    known = F.col("id").isNotNull() & F.col("id_type").isNotNull()
    placed = known & F.col("_at").isNotNull()
    hour = F.floor(F.col("_at") / F.lit(MICROS_PER_HOUR))
    dealt = rows.where(placed).withColumns({"_hour": hour, "_in": F.explode(F.array(hour, hour + 1))})
    before = Window.partitionBy("id", "id_type", "_in").orderBy("_at").rangeBetween(-MICROS_PER_HOUR, -1)
    paced = dealt.withColumn("recent", F.count(F.lit(1)).over(before) + 1).where(F.col("_fresh") & (F.col("_in") == F.col("_hour")))
    others = rows.where(~placed & F.col("_fresh")).withColumn("recent", F.when(known, F.lit(1).cast("long")))
    columns = [*requests.columns, "recent"]
    return paced.select(columns).unionByName(others.select(columns))
