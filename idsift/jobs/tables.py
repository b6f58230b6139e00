"""Shared table access for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idsift.sources.tables import edges_by_position, read_table


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table: the four edge strings bound by position, then the two timestamps."""
    return edges_by_position(read_table(spark, tables_dir, "id_edges"), keep_rest=True)


def counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "id_counts")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "id_requests")


def attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that come in bursts."""
    return read_table(spark, tables_dir, "id_attempts")


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_labels")
