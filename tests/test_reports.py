"""Score reports and sketches against brute-force results computed from collected rows."""

import datetime as dt
import random

import numpy as np
import pytest

from idsift.operators import  sketches

SCORE_SCHEMA = "id string, id_type string, anomaly_proba double"


def _score_rows():
    rnd = random.Random(1)
    rows = []
    for t in ("login", "email"):
        for i in range(150):
            rows.append((f"{t}{i:03d}", t, round(0.5 + rnd.random() * 0.5, 3)))
    rows += [("tie-b", "login", 0.999), ("tie-a", "login", 0.999), (None, "login", None), ("n", "email", None),
             ("top", "email", 1.0)]
    return rows


def _hub_edges(spark):
    rnd = random.Random(5)
    rows = [("00000000-0000-0000-0000-000000000000", "idfa", f"n{rnd.randrange(500)}", "login") for _ in range(3000)]
    rows += [("hub-b", "login", f"n{rnd.randrange(50)}", "other") for _ in range(400)]
    rows += [("mid", "login", "x", "other") for _ in range(60)]
    rows += [(f"u{rnd.randrange(4000)}", "login", f"n{rnd.randrange(9)}", None) for _ in range(9000)]
    rows += [(None, "login", "z", "other") for _ in range(500)]
    return spark.createDataFrame(rows, "id string, id_type string, neighbour_id string, neighbour_id_type string"), rows


def test_approx_top_hubs_bounds(spark):
    df, rows = _hub_edges(spark)
    got = {(r[0], r[1]): (r[2], r[3]) for r in sketches.approx_top_hubs(df.repartition(6)).collect()}
    n = sum(1 for r in rows if r[0] is not None)
    exact = {}
    for r in rows:
        if r[0] is not None:
            exact[(r[0], r[1])] = exact.get((r[0], r[1]), 0) + 1
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, (est, share) in got.items():
        assert abs(exact[k] - est) <= n / 1000
        assert share == pytest.approx(est / n)


def test_approx_distinct_neighbours(spark):
    df, rows = _hub_edges(spark)
    got = {r[0]: r[2] for r in sketches.approx_distinct_neighbours(df, "login").collect()}
    exact = {}
    for i, t, n_id, n_t in rows:
        if t == "login":
            exact.setdefault(i, set())
            if n_id is not None:
                exact[i].add((n_id, n_t))
    for i, s in exact.items():
        e = len(s)
        if e <= 1:
            assert got[i] == e
        else:
            assert abs(got[i] - e) <= 0.15 * e


def test_approx_count_quantiles(spark):
    df, rows = _hub_edges(spark)
    got = sketches.approx_count_quantiles(df, ("login", "idfa")).collect()
    counts = {}
    for i, t, _, _ in rows:
        if t == "login":
            counts[i] = counts.get(i, 0) + 1
    values = sorted(counts.values())
    n = len(values)
    qs = [(r["q"], r["value"]) for r in got if r["id_type"] == "login"]
    assert [q for q, _ in qs] == [0.5, 0.9, 0.99, 0.999]
    for q, v in qs:
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n
    assert [v for _, v in qs] == sorted(v for _, v in qs)
