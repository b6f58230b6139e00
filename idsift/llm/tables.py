"""Shared steps of the corpus operators: bounded broadcasts, spread-out numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of a side that may be broadcast: a few tens of MB for the narrow rows used here.
BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table for broadcast when it has at most ``max_rows`` rows.

    A larger one is returned as it is, and Spark joins it by shuffling.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def uniform(seed: int, *cols: Column) -> Column:
    """A repeatable number in (0, 1) from the values of ``cols``."""
    mixed = F.xxhash64(F.lit(seed), *cols)
    return (F.shiftrightunsigned(mixed, 12).cast("double") + 0.5) / F.lit(float(1 << 52))


def numbered(df: DataFrame, group: str, bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: a number from 0 without gaps in each ``group``, over many tasks.

    ``bucket`` splits a group into parts of moderate size. Counts per part give each part its
    first number, and rows are ordered only inside their part.
    """
    df = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_bucket", F.coalesce(F.sum("_rows").over(first), F.lit(0)).alias("_first"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (
        df.withColumn("_inside", inside)
        .join(offsets, [group, "_bucket"])
        .withColumn(name, (F.col("_first") + F.col("_inside")).cast("long"))
        .drop("_bucket", "_first", "_inside")
    )
