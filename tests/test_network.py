"""Graph reports against plain versions. All identifiers and links are made up for these tests."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from idsift.jobs import scoring
from idsift.operators import network, similar
from idsift.operators.groups import group_cases
from tests.conftest import data_dir

SCHEMA = "id string, id_type string, neighbour_id string, neighbour_id_type string"


def invented_links(seed, people, rows):
    """Links among a few well-linked identifiers and many others, with nulls, repeats and links to oneself."""
    rng = random.Random(seed)
    weights = [1 / (i + 1) for i in range(people)]
    out = []
    for i in range(rows):
        other = None if i % 9 == 0 else str(rng.randrange(people))
        out.append((str(rng.choices(range(people), weights)[0]), f"t{rng.randrange(2)}", other, "t0"))
    return out


def neighbours_of(rows):
    linked = defaultdict(set)
    for a, a_type, b, b_type in rows:
        if None not in (a, a_type, b, b_type) and (a, a_type) != (b, b_type):
            linked[a, a_type].add((b, b_type))
            linked[b, b_type].add((a, a_type))
    return linked


@pytest.mark.parametrize("people,rows", [(12, 40), (60, 500), (40, 60)])
def test_core_numbers_equal_plain_peeling(spark, people, rows):
    links = invented_links(1, people, rows)
    linked = neighbours_of(links)
    left, level, core = {k: set(v) for k, v in linked.items()}, 0, {}
    while left:
        level = max(level, min(map(len, left.values())))
        for node in [n for n, others in left.items() if len(others) <= level]:
            core[node] = level
            for other in left.pop(node):
                left.get(other, set()).discard(node)
    got = network.core_numbers(spark.createDataFrame(links, SCHEMA)).collect()
    assert {(r["id"], r["id_type"]): (r["links"], r["core"]) for r in got} == {n: (len(linked[n]), core[n]) for n in linked}
    assert len(got) == len(linked)


def test_shared_neighbours_equal_set_operations(spark):
    links = invented_links(2, 50, 500)
    linked, want = neighbours_of(links), {}
    for a in linked:
        for b in linked[a]:
            around = (linked[a] | linked[b]) - {a, b}
            if a < b:
                want[a + b] = (len(linked[a] & linked[b]), len(linked[a] & linked[b]) / max(len(around), 1))
    df = spark.createDataFrame(links, SCHEMA)
    got = network.shared_neighbours(df).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == want and len(got) == len(want)
    assert network.shared_neighbours(df.limit(0)).count() == network.core_numbers(df.limit(0)).count() == 0


def test_abuse_spread_solves_its_equations(spark):
    links = [*invented_links(4, 40, 90), ("far", "t0", "away", "t0"), ("seed", "t0", "1", "t0")]
    labels = spark.createDataFrame([("seed", "t0", 1), ("3", "t0", 1), ("1", "t0", 0), ("gone", "t0", 1)], "id string, id_type string, label int")
    df = spark.createDataFrame(links, SCHEMA)
    linked = neighbours_of(links)
    nodes = sorted(linked)
    walk = np.array([[(b in linked[a]) / len(linked[b]) for b in nodes] for a in nodes])
    seeds = np.array([node in (("seed", "t0"), ("3", "t0")) for node in nodes], float)
    want = dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * walk, 0.15 * seeds / seeds.sum())))
    got = network.abuse_spread(df, labels).collect()
    assert len(got) == len(nodes) and abs(sum(r["rank"] for r in got) - 1) < 1e-6
    for r in got:
        node = (r["id"], r["id_type"])
        assert abs(r["rank"] - want[node]) < 1e-9 and r["suspicion"] == r["rank"] / r["links"] and r["links"] == len(linked[node])
        assert r["label"] == {"seed": 1, "3": 1, "1": 0}.get(r["id"] if r["id_type"] == "t0" else None)
    assert {r["rank"] for r in got if r["id"] in ("far", "away")} == {0.0}
    assert network.abuse_spread(df, labels.where("label = 0")).count() == 0


@pytest.fixture
def tables(monkeypatch):
    """Name and columns of every table that a job saves on its way."""
    seen, save = [], network.saved
    monkeypatch.setattr(network, "saved", lambda df, name: seen.append((name, dict(df.dtypes))) or save(df, name))
    return seen


def test_spread_needs_few_rounds(spark, tables):
    df = spark.createDataFrame(invented_links(5, 300, 3000), SCHEMA)
    labels = spark.createDataFrame([("7", "t0", 1)], "id string, id_type string, label int")
    assert abs(network.abuse_spread(df, labels).agg(F.sum("rank")).first()[0] - 1) < 1e-6
    assert 0 < sum(name == "spread" for name, _ in tables) <= 30


@pytest.mark.parametrize("job", [network.core_numbers, network.shared_neighbours])
def test_links_are_saved_as_numbers(spark, tables, job):
    job(spark.createDataFrame(invented_links(6, 10, 30), SCHEMA))
    assert len(tables) > 2 and {kind for name, columns in tables if name != "names" for kind in columns.values()} == {"bigint"}


def test_identifiers_with_equal_numbers_are_numbered_anew(spark, monkeypatch):
    df = spark.createDataFrame(invented_links(7, 20, 60), SCHEMA)
    want, number = sorted(map(tuple, network.shared_neighbours(df).collect())), network.number
    monkeypatch.setattr(network, "number", lambda salt, *columns: number(salt, *columns) % (10**18 if salt else 7))
    assert sorted(map(tuple, network.shared_neighbours(df).collect())) == want


def test_cases_are_ranked_by_verdicts_flags_and_attempts(spark):
    groups = [("a", "t", "a", "t", 3), ("b", "t", "a", "t", 3), ("c", "t", "a", "t", 3), ("x", "t", "x", "t", 2), ("y", "t", "x", "t", 2), ("p", "t", "p", "t", 1)]
    found = spark.createDataFrame(groups, "id string, id_type string, group_id string, group_id_type string, members long")
    labels = spark.createDataFrame([("a", "t", 0), ("x", "t", 1)], "id string, id_type string, label int")
    flagged = spark.createDataFrame([("a", "t", True), ("b", "t", True), ("c", "t", False), ("y", "t", None)], "id string, id_type string, is_anomaly boolean")
    attempts = spark.createDataFrame([(1, "y", "t"), (1, "y", "t"), (2, "x", "t"), (3, "c", "t"), (4, "y", "u")], "request_id long, id string, id_type string")
    got = group_cases(found, labels, flagged, attempts)
    assert got.columns == ["group_id", "group_id_type", "members", "reviewed", "abusive", "flagged", "attempts", "rank"]
    assert sorted(map(tuple, got.collect())) == [("a", "t", 3, 1, 0, 1, 1, 2), ("p", "t", 1, 0, 0, 0, 0, 3), ("x", "t", 2, 1, 1, 0, 2, 1)]


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_similar_ids_equal_all_comparisons(spark):
    rng = random.Random(3)
    ids = {"".join(rng.choices("aB😀é", k=rng.randint(0, 5))) for _ in range(300)} | {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499}
    want = {tuple(sorted(pair, key=str.encode)) for pair in itertools.combinations(sorted(ids), 2) if one_edit(*pair)}
    rows = [(i, "login", None, None) for i in [*ids, *list(ids)[:9]]] + [(None, "login", None, None), ("aa", "email", None, None)]
    got = [tuple(r) for r in similar.similar_ids(spark.createDataFrame(rows, SCHEMA), "login").collect()]
    assert len(got) == len(want) and {r[:2] for r in got} == want and {r[2] for r in got} == {"login"}


def test_credits_add_up_to_the_path_and_scores_agree(spark, out_dir):
    features = ["frequency", "alternating", "periodicity", "repetitions", "neighbours"]
    told = scoring.explain_scores(spark, data_dir("sf0.001"), out_dir, trees=20)
    rows = told.toPandas()
    known = rows.dropna(subset=["path_length"])
    assert len(known) and np.allclose(known["base"] + known[features].sum(axis=1), known["path_length"], atol=1e-9)
    lowest = known[features].astype(float)
    assert (lowest.idxmin(axis=1)[known["reason"].notna()] == known["reason"].dropna()).mean() > 0.99  # but for ties
    assert known["reason"].isna().equals(lowest.min(axis=1) >= -1e-9)
    scored = scoring.score_all_types(spark, data_dir("sf0.001"), out_dir, trees=20)
    both = told.withColumnRenamed("anomaly_proba", "own").join(scored, ["id", "id_type"])
    assert both.where(F.abs(F.col("own") - F.col("anomaly_proba")) > 1e-12).count() == 0
    assert told.count() == scored.count()
