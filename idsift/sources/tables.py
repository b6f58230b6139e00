"""Table access: a directory of Parquet tables, or delimited text with the project schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.functions.counts import parse_count
from idsift.types import EDGE_COLUMNS, EDGES_SCHEMA, NEIGHBOURS_TEXT_SCHEMA
from idsift.sources.text import read_csv


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a directory of tables (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a directory of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def edges_by_position(df: DataFrame, keep_rest: bool = False) -> DataFrame:
    """Bind the first four columns to the edge schema by position, as strings, values unchanged.

    With ``keep_rest``, columns after the fourth (such as event and arrival times) are kept
    under their own names.
    """
    if len(df.columns) < len(EDGE_COLUMNS):
        raise ValueError(
            f"an edge table needs at least {len(EDGE_COLUMNS)} columns, got {df.columns}"
        )
    head = [F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(df.columns, EDGE_COLUMNS)]
    rest = [F.col(f"`{c}`") for c in df.columns[len(EDGE_COLUMNS):]] if keep_rest else []
    return df.select(*head, *rest)


def read_edges(
    spark: SparkSession, path: str, fmt: str = "parquet", header: bool = True, multi_line: bool | None = None
) -> DataFrame:
    """Read an edge table as four strings bound by position.

    ``fmt`` is ``'parquet'`` or ``'csv'``; for CSV the header row, if any, is skipped and the
    fixed schema is applied by position, so differently named headers still bind. CSV files are
    split over tasks unless their values hold line breaks (``multi_line``, found out by default).
    """
    if fmt == "csv":
        return read_csv(spark, path, EDGES_SCHEMA, header=header, multi_line=multi_line)
    return edges_by_position(spark.read.format(fmt).load(path))


def read_neighbours(
    spark: SparkSession, path: str, fmt: str = "parquet", header: bool = False, multi_line: bool | None = None
) -> DataFrame:
    """Read a neighbours table and turn its count into bigint without failing on bad text."""
    if fmt == "csv":
        raw = read_csv(spark, path, NEIGHBOURS_TEXT_SCHEMA, header=header, multi_line=multi_line)
    else:
        raw = spark.read.format(fmt).load(path)
    return neighbours_from_text(raw)


def neighbours_from_text(df: DataFrame) -> DataFrame:
    """``(id, id_type, neighbours_number text)`` to the neighbours schema with a bigint count."""
    return df.select(
        F.col("id").cast("string").alias("id"),
        F.col("id_type").cast("string").alias("id_type"),
        parse_count(F.col("neighbours_number").cast("string")).alias("neighbours_number"),
    )
