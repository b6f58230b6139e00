"""Keeping stored tables current: incremental counts, refreshed snapshots, merged scores,
quarantined rows and text exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.operators.graph import count_neighbours, edges_of_type
from idsift.plans.scoring import ScoreParams, ScoreRun
from idsift.sources.tables import neighbours_from_text
from idsift.sources.text import read_csv, write_csv
from idsift.streaming.io import BatchFolderSink
from idsift.types import NEIGHBOURS_SCHEMA, NEIGHBOURS_TEXT_SCHEMA


def _micros(ts: datetime) -> int:
    return int(round(ts.timestamp() * 1_000_000))


def incremental_neighbour_counts(edges: DataFrame, path: str, id_type: str, cutoffs: list[datetime]) -> DataFrame:
    """Add each arrival batch ``(previous cutoff, cutoff]`` of edge rows to the counts stored at ``path``.

    Each batch reads only its own arrival window (a filter pushed into the scan) and stores its
    counts per id once, under its cutoff. A restarted run skips stored batches, so it neither loses
    nor double-counts one. The neighbours table is the sum of the batches.
    """
    spark, stored = edges.sparkSession, BatchFolderSink(path)
    done = max((batch for batch, _ in stored.committed(spark)), default=None)
    for hi in sorted(map(_micros, cutoffs)):
        if done is not None and hi <= done:
            continue
        arrived = F.col("ingested_at")
        cond = arrived <= F.timestamp_micros(F.lit(hi))
        if done is not None:
            cond = cond & (arrived > F.timestamp_micros(F.lit(done)))
        stored(count_neighbours(edges.where(cond), id_type), hi)
        done = hi
    return stored.read(spark, NEIGHBOURS_SCHEMA).groupBy("id", "id_type").agg(F.sum("neighbours_number").alias("neighbours_number"))


def upsert_scores(before: DataFrame, after: DataFrame, changed: DataFrame, path: str) -> DataFrame:
    """Merge the scores of a later run into those of an earlier one, by identifier.

    Identifiers in ``changed`` take the score of ``after`` (``run`` is 'new'), others keep theirs
    ('old'). Both runs are stored once at ``path``, and for each identifier the latest row counts.
    """
    spark, stored = after.sparkSession, BatchFolderSink(path)
    columns = ["id", "id_type", "anomaly_proba"]
    stored(before.select(*columns), 0)
    keys = changed.select("id", "id_type").distinct()
    # Keys are compared null-safely: a NULL id is one identifier of its type.
    on_key = after["id"].eqNullSafe(keys["id"]) & (after["id_type"] == keys["id_type"])
    stored(after.join(keys, on_key, "left_semi").select(*columns), 1)
    both = stored.read_with_batch(spark, before.select(*columns).schema)
    latest = both.groupBy("id", "id_type").agg(F.max_by("anomaly_proba", "batch").alias("anomaly_proba"), F.max("batch").alias("batch"))
    return latest.select(*columns, F.when(F.col("batch") == 0, "old").otherwise("new").alias("run"))


def score_and_merge(
    spark: SparkSession,
    edges: DataFrame,
    out_dir: str,
    id_type: str,
    cutoff: datetime,
    params: ScoreParams = ScoreParams(),
) -> DataFrame:
    """Stored scores from rows that arrived before ``cutoff``, then a run over all rows
    merged in for the keys that received rows at or after it."""
    t = F.timestamp_micros(F.lit(_micros(cutoff)))
    arrived = F.col("ingested_at")
    before = ScoreRun(spark, f"{out_dir}/run_before", (id_type,), params).run(edges.where(arrived < t))
    full = ScoreRun(spark, f"{out_dir}/run_all", (id_type,), params).run(edges)
    return upsert_scores(before, full, edges_of_type(edges, id_type).where(arrived >= t), f"{out_dir}/scores")


def split_by_status(df: DataFrame, good: F.Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once, partitioned into good and bad rows, and read both parts back."""
    spark = df.sparkSession
    status = F.when(good, F.lit("good")).otherwise(F.lit("bad"))
    df.withColumn("status", status).write.partitionBy("status").parquet(path)
    schema = T.StructType(df.schema.fields + [T.StructField("status", T.StringType(), True)])
    both = spark.read.schema(schema).parquet(path)
    keep = [c for c in df.columns]
    return (
        both.where(F.col("status") == "good").select(*keep),
        both.where(F.col("status") == "bad").select(*keep),
    )


def export_neighbours_csv(
    neighbours: DataFrame, path: str, header: bool = False, mode: str = "errorifexists"
) -> DataFrame:
    """Write a neighbours table as CSV in the declared column order and read it back."""
    write_csv(neighbours, path, columns=list(NEIGHBOURS_SCHEMA.fieldNames()), header=header, mode=mode)
    back = read_csv(neighbours.sparkSession, path, NEIGHBOURS_TEXT_SCHEMA, header=header)
    return neighbours_from_text(back)
