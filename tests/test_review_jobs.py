"""Jobs that help reviewers, compared with plain Python over the collected tables."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from idsift.jobs import graph, identifiers, scoring, tables
from idsift.operators.ranking import with_rank
from idsift.plans.scoring import ScoreRun
from idsift.types import ALL_TYPES, FEATURES
from tests.conftest import data_dir

PARAMS = {"trees": 10, "seed": 3}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def run(spark, folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("scored") / "run")
    scoring.score_all_types(spark, folder, out, **PARAMS)
    return ScoreRun(spark, out, ALL_TYPES)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_ranks_have_no_gaps_in_large_groups(spark):
    df = spark.range(5000).selectExpr("if(id % 3 = 0, null, 'a') as g", "id % 7 as v", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep all eight ranges
    try:
        got = with_rank(df, "g", [F.col("v").desc(), F.col("id").asc()]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for g in (None, "a"):
        mine = sorted((r for r in got if r["g"] == g), key=lambda r: (-r["v"], r["id"]))
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))


def test_burst_scores(spark, folder, run):
    requests = {r["request_id"]: r for r in rows(tables.attempts(spark, folder))}
    hours, links = defaultdict(Counter), Counter()
    for r in requests.values():
        if r["id"] is not None and r["id_type"] is not None:
            hours[r["id"], r["id_type"]][r["channel"], r["requested_at"].strftime("%F %H")] += 1
    for r in rows(tables.edges(spark, folder)):
        links[r["id"], r["id_type"]] += 1
    stored = {(r["id"], r["id_type"]): r["anomaly_proba"] for r in rows(run.scores())}
    got = rows(scoring.burst_scores(spark, folder, output_dir=run.out, **PARAMS))
    assert len(got) == len(hours)
    for r in got:
        key = r["id"], r["id_type"]
        counts = hours[key].values()
        assert (r["requests"], r["bursts"], r["peak"]) == (sum(counts), sum(c >= 5 for c in counts), max(counts))
        assert r["neighbours"] == links[key]
        assert (r["anomaly_proba"] is None) == (r["id_type"] not in ALL_TYPES)
        if key in stored:
            assert r["anomaly_proba"] == pytest.approx(stored[key])
    for id_type in {r["id_type"] for r in got}:
        mine = [r for r in got if r["id_type"] == id_type]
        mine.sort(key=lambda r: (r["bursts"] == 0, -(r["anomaly_proba"] or 0), r["id"].encode()))
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))


def test_review_queue(spark, folder, run):
    labels = {(r["id"], r["id_type"]) for r in rows(scoring.latest_review_labels(spark, folder))}
    props = rows(run.properties())
    got = {(r["id"], r["id_type"]): r for r in rows(scoring.review_queue(spark, folder, run.out, **PARAMS))}
    flagged = set()
    for t in ALL_TYPES:
        flagged |= {(r["id"], t) for r in rows(scoring.flag_anomalies(spark, folder, t, **PARAMS)) if r["is_anomaly"]}
    assert set(got) == flagged - labels
    for t in ALL_TYPES:
        known = {f: [r[f] for r in props if r["id_type"] == t and r[f] is not None] for f in FEATURES}
        for p in props:
            row = got.get((p["id"], p["id_type"]))
            if p["id_type"] != t or not row:
                continue
            off = {}
            for f, values in known.items():
                mean = sum(values) / len(values)
                if min(values) < max(values):
                    off[f] = (p[f] - mean) / math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
            most = max(map(abs, off.values()))
            assert row["feature"] == next(f for f in off if abs(off[f]) > most - 1e-9)
            assert row["value"] == p[row["feature"]] and row["deviation"] == pytest.approx(off[row["feature"]])


def test_anomaly_rate_report(spark, folder, run):
    labels = {(r["id"], r["id_type"]): r["label"] for r in rows(scoring.latest_review_labels(spark, folder))}
    scored = [r for r in rows(run.scores()) if r["anomaly_proba"] is not None]
    got = rows(scoring.anomaly_rate_report(spark, folder, (0.05, 0.2), run.out, **PARAMS))
    assert len(got) == 2 * len({r["id_type"] for r in scored})
    for r in got:
        mine = [(s["anomaly_proba"] > r["cutoff"], labels.get((s["id"], s["id_type"]))) for s in scored if s["id_type"] == r["id_type"]]
        above = [label for over, label in mine if over]
        known = [label for label in above if label is not None]
        assert (r["flagged"], r["flagged_labelled"], r["caught"]) == (len(above), len(known), known.count(1))
        assert (r["labelled"], r["positives"]) == (sum(x is not None for _, x in mine), sum(x == 1 for _, x in mine))
        assert r["precision"] == (known.count(1) / len(known) if known else None)


def test_saved_model_scores_later_links(spark, folder, out_dir):
    got = rows(scoring.score_with_saved_model(spark, folder, output_dir=out_dir, **PARAMS))
    counts = {r["id"]: r["neighbours_number"] for r in rows(graph.build_neighbour_counts(spark, folder)) if r["id_type"] == "login"}
    assert got and len({r["id"] for r in got}) == len(got)
    for r in got:
        assert r["neighbours"] == counts[r["id"]]
        assert r["anomaly_proba"] is None if r["id"] is None else 0.5 < r["anomaly_proba"] <= 1
    assert ScoreRun.load(spark, out_dir, "login").params.trees == PARAMS["trees"]
    with pytest.raises(ValueError, match="fitted for"):
        ScoreRun.load(spark, out_dir, "email")
    with pytest.raises(FileNotFoundError):
        ScoreRun.load(spark, out_dir + "/none", "login")


@pytest.mark.parametrize("id_type", ["login", "it's"])
def test_audit_of_counts(spark, folder, id_type):
    counted = Counter(r["id"] for r in rows(tables.edges(spark, folder)) if r["id_type"] == id_type and r["id"] is not None)
    listed = {r["id"] for r in rows(tables.counts(spark, folder)) if r["id_type"] == id_type and r["id"] is not None}
    got = {r["id"]: r for r in rows(identifiers.audit_neighbour_counts(spark, folder, id_type))}
    assert set(got) == set(counted) | listed
    for key, r in got.items():
        assert r["counted"] == counted[key] and r["agrees"] is (r["stored"] == r["counted"])
        assert key in listed or r["stored"] is None
