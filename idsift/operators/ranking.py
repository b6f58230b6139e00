"""Gapless ranks over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idsift.session import new_run_dir


def with_rank(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: each row's number from 1 in its ``group``, in ``order`` (columns by name).

    Rows are split into ranges of ``group`` and ``order``, which are stored. A row's number is
    its number in its range plus the rows of the group's earlier ranges.
    """
    path = new_run_dir(df.sparkSession, "ranges")
    df.repartitionByRange(F.col(group).asc(), *order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = df.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        ranges.groupBy(group, "_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(F.col(group).alias("_group"), F.col("_range").alias("_of"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of"))
    numbered = ranges.withColumn("_inside", inside).join(first, same)
    return numbered.select(*df.columns, (F.col("_first") + F.col("_inside")).cast("long").alias(name))
