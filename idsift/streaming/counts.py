"""Neighbour counts maintained while edge rows arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.operators.graph import count_neighbours, utc_day
from idsift.streaming.io import BatchFolderSink, KeyedChangeLog, persisted, run_until_caught_up
from idsift.types import NEIGHBOURS_SCHEMA

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("id_type", T.StringType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("links", T.LongType(), True),
    ]
)
LATEST_SCHEMA = T.StructType([T.StructField("arrival", T.TimestampType(), True)])


class StreamingNeighbourCounts:
    """Edge rows per raw source id of one type, kept current as edges arrive.

    A streaming aggregate in update mode: each micro-batch emits the new totals of the ids
    it touched, logged per batch. No watermark drops rows, so replayed and late rows count
    like any other. The running totals are operator state in the checkpoint.
    """

    def __init__(self, spark: SparkSession, out_dir: str, id_type: str = "login"):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.id_type = id_type
        self.sink = KeyedChangeLog(f"{self.out}/counts", ["id", "id_type"])

    def writer(self, edges: DataFrame):
        counts = count_neighbours(edges, self.id_type)
        return counts.writeStream.outputMode("update").foreachBatch(self.sink)

    def run(self, edges: DataFrame) -> DataFrame:
        run_until_caught_up(self.writer(edges), f"{self.out}/checkpoint")
        return self.result()

    def result(self) -> DataFrame:
        return self.sink.read(self.spark, NEIGHBOURS_SCHEMA)


class StreamingDailyLinks:
    """Links per (source id, observed UTC day) of one type from the edge stream.

    A row is late when it arrives (``ingested_at``) more than ``lateness`` after the end of
    its observed day; late rows go to a side table and are not counted. That depends on the row
    alone, so all others count in whatever order their files land.

    The stream keeps no state between micro-batches. Each stores its own counts of the days that are
    still open. When the latest arrival passes a day's lateness, the day is closed: its counts are
    summed to one row per id, and those of its micro-batches aren't read again. What a file
    adds to a closed day when it lands out of order is stored beside these rows and summed on reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        id_type: str = "login",
        lateness: dt.timedelta = dt.timedelta(days=1),
    ):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.id_type = id_type
        self.lateness = lateness
        self.open = BatchFolderSink(f"{self.out}/open")
        self.closed = BatchFolderSink(f"{self.out}/closed")
        self.latest = BatchFolderSink(f"{self.out}/latest_arrival")
        self.late = BatchFolderSink(f"{self.out}/late")

    def last_closed(self, before: int | None = None) -> dt.date | None:
        """The last day whose lateness has passed, by all micro-batches or those before ``before``."""
        seen = self.latest.read_with_batch(self.spark, LATEST_SCHEMA)
        if before is not None:
            seen = seen.where(F.col("batch") < before)
        ended = F.floor((F.max(F.unix_micros("arrival")) - self._lateness_us()) / F.lit(86_400_000_000)).cast("int")
        return seen.select(F.date_from_unix_date(ended - 1).alias("day")).first()["day"]

    def _lateness_us(self) -> int:
        return int(self.lateness.total_seconds() * 1_000_000)

    def _write(self, edges: DataFrame, batch_id: int) -> None:
        day_end = (F.unix_date(F.col("day")).cast("long") + 1) * F.lit(86_400_000_000)
        rows = (
            edges.where((F.col("id_type") == F.lit(self.id_type)) & F.col("observed_at").isNotNull())
            .withColumn("day", utc_day("observed_at"))
            .withColumn("__late", F.unix_micros(F.col("ingested_at")) > day_end + F.lit(self._lateness_us()))
        )
        with persisted(rows):
            self.late(rows.where("__late").drop("__late"), batch_id)
            counts = rows.where("not __late").groupBy("id", "id_type", "day").agg(F.count(F.lit(1)).alias("links"))
            self.latest(edges.agg(F.max("ingested_at").alias("arrival")), batch_id)
            before, now = (F.lit(self.last_closed(until)) for until in (batch_id, batch_id + 1))
            was_closed = F.coalesce(F.col("day") <= before, F.lit(False))
            self.open(counts.where(~was_closed).sort("day"), batch_id)  # in order, so that readers skip closed days
            closing = self.open.read_with_batch(self.spark, DAILY_SCHEMA).where((F.col("batch") <= batch_id) & ~was_closed & (F.col("day") <= now))
            self.closed(_summed(closing.drop("batch").unionByName(counts.where(was_closed))), batch_id)

    def run(self, edges: DataFrame) -> DataFrame:
        run_until_caught_up(edges.writeStream.outputMode("append").foreachBatch(self._write), f"{self.out}/checkpoint")
        return self.result()

    def result(self) -> DataFrame:
        closed = F.coalesce(F.col("day") <= F.lit(self.last_closed()), F.lit(False))
        still_open = self.open.read(self.spark, DAILY_SCHEMA).where(~closed)
        return _summed(self.closed.read(self.spark, DAILY_SCHEMA).unionByName(still_open))

    def late_rows(self, schema: T.StructType) -> DataFrame:
        return self.late.read(self.spark, schema)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("id", "id_type", "day").agg(F.sum("links").alias("links"))
