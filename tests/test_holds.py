"""Requests held as they arrive: pace by definition, scores as in batch, any split into micro-batches."""

import datetime as dt
import os

from pyspark.sql import functions as F
from idsift.operators.requests import with_pace

HOUR = dt.timedelta(hours=1)


def pace_by_definition(rows):
    """``recent`` per request id, comparing every request with all others of its identifier."""
    unique = {r["request_id"]: r for r in rows}
    same = {}
    for r in unique.values():
        same.setdefault((r["id"], r["id_type"]), []).append(r["requested_at"])
    return {
        k: None if r["id"] is None or r["id_type"] is None
        else 1 + sum(dt.timedelta(0) < r["requested_at"] - t <= HOUR for t in same[r["id"], r["id_type"]])
        for k, r in unique.items()
    }


def test_pace_at_the_edges_of_an_hour(spark):
    start = dt.datetime(2026, 9, 1, 10, 59, 59)
    steps = [0, 0, 1, 3600, 3601, 7201]  # seconds: two at once, exactly an hour apart, just over it
    rows = [(i, "a", "login", start + dt.timedelta(seconds=s)) for i, s in enumerate(steps)]
    rows += [(10, None, "login", start), (11, "a", None, start), (12, "a", "login", None)]
    df = spark.createDataFrame(rows, "request_id long, id string, id_type string, requested_at timestamp")
    got = {r["request_id"]: r["recent"] for r in with_pace(df, F.lit(True)).collect()}
    assert got == {0: 1, 1: 1, 2: 3, 3: 4, 4: 3, 5: 2, 10: None, 11: None, 12: 1}
