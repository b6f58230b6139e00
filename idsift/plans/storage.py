"""Durable outputs: stage folders committed by a marker.

Every write goes to a fresh attempt folder with a unique name, and a small marker file naming
that folder is written only after the write succeeded. Readers follow the marker. A rerun
therefore skips committed stages and writes an interrupted one again into a new folder; the
partial output of the interrupted attempt is ignored, never read and never deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from idsift.session import path_exists, read_marker, write_marker

_STAGE_MARKER = "_COMMITTED"


def stage_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{_STAGE_MARKER}")


def stage_folder(spark: SparkSession, path: str) -> str | None:
    """The committed attempt folder of a stage, or None when the stage is not complete."""
    if not stage_complete(spark, path):
        return None
    return f"{path}/{read_marker(spark, f'{path}/{_STAGE_MARKER}').strip()}"


def write_stage(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write a stage output into a new attempt folder, then commit it."""
    attempt = f"attempt-{uuid.uuid4().hex[:16]}"
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(f"{path}/{attempt}")
    write_marker(df.sparkSession, f"{path}/{_STAGE_MARKER}", attempt)
    return f"{path}/{attempt}"
