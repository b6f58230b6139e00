"""Pairs of identifiers that are a single edit apart, from an index of ids with one character left out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idsift.session import saved, ship_package

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def left_out_keys(text: str) -> np.ndarray:
    """A hash of the whole text, then one of each text with one code point left out."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes = (codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    powers = np.full(len(codes), _BASE, np.uint64)
    powers[:1] = 1
    sums = np.append(np.uint64(0), np.cumsum(codes * np.cumprod(powers)))
    # What follows the gap moves up by one place.
    return np.append(sums[-1], sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_INVERSE)).view(np.int64)


def similar_ids(edges: DataFrame, id_type: str) -> DataFrame:
    """Pairs of source ids of one type, one of which becomes the other by one inserted, deleted or replaced code point.

    Two ids that differ in one character are equal without it; one that has a character more is the
    other one without it. So equal keys find every pair, and only such pairs are compared. Each
    id gives one narrow row per character. Returns ``id`` < ``similar_id`` in binary order and ``id_type``.
    """
    ship_package(edges.sparkSession)
    sources = edges.where((F.col("id_type") == F.lit(id_type)) & F.col("id").isNotNull()).select("id").distinct()
    ids = saved(sources.withColumn("number", F.monotonically_increasing_id()), "numbered-ids")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in zip(batch.column("number").to_pylist(), batch.column("id").to_pylist()):
                keys = left_out_keys(text)
                columns = [np.full(len(keys), number), np.arange(-1, len(keys) - 1), np.full(len(keys), len(text)), keys]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["number", "gap", "length", "key"])

    keys = saved(ids.mapInArrow(index, "number long, gap long, length long, key long"), "left-out-keys")
    gaps = keys.where("gap >= 0")
    one, other = gaps.withColumnRenamed("number", "x"), gaps.withColumnRenamed("number", "y")
    replaced = one.join(other, ["gap", "length", "key"]).where("x < y").select("x", "y")
    longer = gaps.select(F.col("number").alias("x"), (F.col("length") - 1).alias("length"), "key")
    inserted = longer.join(keys.where("gap < 0").select(F.col("number").alias("y"), "length", "key"), ["length", "key"]).select("x", "y")
    pairs = replaced.unionByName(inserted).distinct()
    named = pairs.join(ids.select(F.col("number").alias("x"), F.col("id").alias("a")), "x").join(ids.select(F.col("number").alias("y"), F.col("id").alias("b")), "y")
    near = named.where(F.levenshtein("a", "b", 1) == 1)
    return near.select(F.least("a", "b").alias("id"), F.greatest("a", "b").alias("similar_id"), F.lit(id_type).alias("id_type"))
