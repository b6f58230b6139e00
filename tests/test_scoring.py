"""The scoring run: resumable stages, score properties, flags, sampling, scaling and merges."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from idsift.jobs import scoring as scoring_jobs
from idsift.jobs import tables
from idsift.operators import model
from idsift.operators.forest import EmptyTrainingSample
from idsift.plans.maintenance import incremental_neighbour_counts
from idsift.plans.scoring import ScoreParams, ScoreRun, StopRun
from tests.conftest import data_dir

SMALL = "sf0.001"
PARAMS = ScoreParams(trees=30, seed=5)


def _scores(df):
    return sorted(((r["id"], r["id_type"], r["anomaly_proba"]) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def uninterrupted_run(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("ref"))
    run = ScoreRun(spark, out, ("login",), PARAMS)
    return run, _scores(run.run(tables.edges(spark, data_dir(SMALL))))


@pytest.mark.parametrize("stop", ["neighbours", "properties", "model", "scores"])
def test_restart_after_any_stage_gives_same_outputs(spark, uninterrupted_run, out_dir, stop):
    ref_run, ref = uninterrupted_run
    edges = tables.edges(spark, data_dir(SMALL))
    run = ScoreRun(spark, out_dir, ("login",), PARAMS)
    with pytest.raises(StopRun):
        run.run(edges, stop_after=stop)
    assert _scores(run.run(edges)) == ref
    assert sorted(map(tuple, run.properties().collect()), key=repr) == sorted(
        map(tuple, ref_run.properties().collect()), key=repr
    )


def test_partial_stage_output_is_redone(spark, uninterrupted_run, out_dir):
    _, ref = uninterrupted_run
    edges = tables.edges(spark, data_dir(SMALL))
    run = ScoreRun(spark, out_dir, ("login",), PARAMS)
    with pytest.raises(StopRun):
        run.run(edges, stop_after="model")
    # A stopped writer left a stray file and no completion marker.
    os.makedirs(os.path.join(out_dir, "anomaly_probas", "id_type=login"))
    spark.createDataFrame([("junk", 0.1)], "id string, anomaly_proba double").write.parquet(
        os.path.join(out_dir, "anomaly_probas", "id_type=login", "stray")
    )
    assert _scores(run.run(edges)) == ref


def test_score_properties(spark, uninterrupted_run):
    run, ref = uninterrupted_run
    props = {(r["id"], r["id_type"]): tuple(r)[2:] for r in run.properties().collect()}
    values = [p for _, _, p in ref if p is not None]
    assert values and all(0.5 < p <= 1.0 for p in values)
    by_features = {}
    for i, t, p in ref:
        if i is None:
            assert p is None
        by_features.setdefault(props[(i, t)], set()).add(p)
    assert all(len(v) == 1 for v in by_features.values())


def test_anomaly_rate_changes_no_score(spark, uninterrupted_run, out_dir):
    _, ref = uninterrupted_run
    other = ScoreParams(trees=30, seed=5, anomaly_rate=0.4)
    run = ScoreRun(spark, out_dir, ("login",), other)
    assert _scores(run.run(tables.edges(spark, data_dir(SMALL)))) == ref


def test_empty_training_sample_fails_clearly(spark, out_dir):
    run = ScoreRun(spark, out_dir, ("login",), ScoreParams(training_sample_rate=0.0, trees=5))
    with pytest.raises(EmptyTrainingSample):
        run.run(tables.edges(spark, data_dir(SMALL)))


def test_training_sample_is_seeded_and_bounded(spark, uninterrupted_run):
    run, _ = uninterrupted_run
    props = run.properties()
    n = props.where(model.complete_features()).count()
    a = model.training_sample(props, 0.5, seed=9)
    b = model.training_sample(props.repartition(5), 0.5, seed=9)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    k = a.count()
    assert abs(k - 0.5 * n) <= 5 * (n * 0.25) ** 0.5 + 1
    assert model.training_sample(props, 1.0).count() == n
    assert model.training_sample(props, 0.0).count() == 0


def test_scaler_standardises_training_rows(spark, uninterrupted_run):
    run, _ = uninterrupted_run
    train = model.training_sample(run.properties(), 1.0)
    stats = model.scaler_stats(model.scaler_fit(train))
    scaled = model.scaler_apply(train, stats).toPandas()
    for f, (mean, sd) in stats.items():
        assert scaled[f].mean() == pytest.approx(0.0, abs=1e-9)
        if sd:
            assert scaled[f].std(ddof=0) == pytest.approx(1.0, rel=1e-9)


def test_scaling_keeps_keys_and_range(spark, uninterrupted_run, out_dir):
    _, ref = uninterrupted_run
    run = ScoreRun(spark, out_dir, ("login",), ScoreParams(trees=30, seed=5, with_scaling=True))
    got = _scores(run.run(tables.edges(spark, data_dir(SMALL))))
    assert [(i, t) for i, t, _ in got] == [(i, t) for i, t, _ in ref]
    assert all(p is None or 0.5 < p <= 1.0 for _, _, p in got)


def test_csv_round_trip_keeps_odd_ids(spark, out_dir):
    # Made-up identifiers with separators, quotes, line breaks and outer spaces.
    rows = [("a,b", "login", 1), ('q"uote', "login", 2), ("line\nbreak", "login", 3), ("  pad  ", "login", 4),
            ("007", "login", 5), ("", "login", 6), (None, "login", 7)]
    df = spark.createDataFrame(rows, "id string, id_type string, neighbours_number long")
    from idsift.plans.maintenance import export_neighbours_csv

    for header in (False, True):
        path = os.path.join(out_dir, f"n{header}.csv")
        back = export_neighbours_csv(df, path, header=header)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
        with pytest.raises(Exception):
            export_neighbours_csv(df, path, header=header)
        export_neighbours_csv(df, path, header=header, mode="overwrite")


def test_upsert_scores_key_set(spark, out_dir):
    cutoff = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    merged = scoring_jobs.upsert_scores(spark, data_dir(SMALL), "login", cutoff, out_dir, trees=20, seed=3)
    keys = [(r["id"], r["id_type"]) for r in merged.collect()]
    assert len(keys) == len(set(keys))
    full = ScoreRun(spark, os.path.join(out_dir, "run_all"), ("login",), ScoreParams(trees=20, seed=3)).scores()
    assert set(keys) == {(r["id"], r["id_type"]) for r in full.collect()}
    e = tables.edges(spark, data_dir(SMALL))
    changed = {(r[0], r[1]) for r in e.where((F.col("id_type") == "login") & (F.col("ingested_at") >= F.lit(cutoff))).select("id", "id_type").collect()}
    new = {(r["id"], r["id_type"]): r["anomaly_proba"] for r in full.collect()}
    for r in merged.collect():
        k = (r["id"], r["id_type"])
        assert r["run"] == ("new" if k in changed else "old")
        if k in changed:
            assert r["anomaly_proba"] == new[k]
    # Running the merge again is a no-op.
    again = scoring_jobs.upsert_scores(spark, data_dir(SMALL), "login", cutoff, out_dir, trees=20, seed=3)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_request_scores(spark, out_dir):
    got = scoring_jobs.score_requests(spark, data_dir(SMALL), output_dir=out_dir, trees=20, seed=2).collect()
    e = tables.edges(spark, data_dir(SMALL)).groupBy("id", "id_type").count().collect()
    links = {(r["id"], r["id_type"]): r["count"] for r in e}
    reqs = tables.requests(spark, data_dir(SMALL)).select("request_id").distinct().count()
    assert len(got) == reqs
    by_key = {}
    for r in got:
        key = (r["id"], r["id_type"])
        want = links.get(key, 0) if r["id"] is not None and r["id_type"] is not None else 0
        assert r["neighbours"] == want
        if r["id"] is None or r["id_type"] not in ("login", "email", "idfa", "gaid"):
            assert r["anomaly_proba"] is None
        else:
            assert 0.5 < r["anomaly_proba"] <= 1.0
        by_key.setdefault(key, set()).add(r["anomaly_proba"])
    assert all(len(v) == 1 for v in by_key.values())


def test_score_from_counts_keeps_every_row(spark, out_dir):
    from idsift.operators.properties import properties_from_counts_text

    rnd = np.random.default_rng(6)
    # Made-up stored counts: repeated keys, exact copies, junk, NaN and NULL counts and ids.
    rows = [(f"user{i:03d}", "login", str(int(rnd.integers(1, 50)))) for i in range(120)]
    rows += [("user000", "login", "7"), ("user001", "login", rows[1][2]), ("junk", "login", "12a"),
             ("nan", "login", "NaN"), ("nul", "login", None), (None, "login", "3"), ("other", "email", "4")]
    counts = spark.createDataFrame(rows, "id string, id_type string, neighbours_number string")
    run = ScoreRun(spark, out_dir, ("login",), ScoreParams(trees=20, seed=1))
    got = run.run_from_properties(properties_from_counts_text(counts)).collect()
    assert len(got) == sum(1 for r in rows if r[1] == "login")
    by_id = {}
    for r in got:
        by_id.setdefault(r["id"], []).append(r["anomaly_proba"])
    assert by_id["junk"] == [None] and by_id["nan"] == [None] and by_id["nul"] == [None] and by_id[None] == [None]
    assert len(by_id["user000"]) == 2 and all(0.5 < p <= 1.0 for p in by_id["user000"])
    assert "other" not in by_id


def test_each_type_gets_its_own_forest(spark, out_dir):
    run = ScoreRun(spark, out_dir, ("login", "email", "idfa", "gaid"), ScoreParams(trees=10, seed=8))
    scores_all = run.run(tables.edges(spark, data_dir(SMALL)))
    forests = run.forests()
    train = run.training().groupBy("id_type").count().collect()
    for r in train:
        model = forests.models[r["id_type"]]
        assert model.psi == min(256, r["count"])
    types = {r["id_type"] for r in scores_all.select("id_type").distinct().collect()}
    assert types <= {"login", "email", "idfa", "gaid"}


def test_score_drift_against_both_runs(spark, out_dir):
    cutoff = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    got = scoring_jobs.score_drift(spark, data_dir(SMALL), "login", cutoff, 0.01, out_dir, trees=15, seed=3).collect()
    before = {(r["id"], r["id_type"]): r["anomaly_proba"] for r in ScoreRun(
        spark, os.path.join(out_dir, "before"), ("login",), ScoreParams(trees=15, seed=3)).scores().collect()}
    after = {(r["id"], r["id_type"]): r["anomaly_proba"] for r in ScoreRun(
        spark, os.path.join(out_dir, "after"), ("login",), ScoreParams(trees=15, seed=3)).scores().collect()}
    common = [k for k in before if k in after and before[k] is not None and after[k] is not None]
    diffs = [after[k] - before[k] for k in common]
    assert len(got) == 1
    row = got[0]
    assert row["ids_compared"] == len(common)
    assert row["moved"] == sum(1 for d in diffs if abs(d) > 0.01)
    assert row["mean_change"] == pytest.approx(sum(diffs) / len(diffs))


def test_normalized_scores(spark, out_dir):
    from idsift.operators.properties import normalized_properties

    got = scoring_jobs.normalized_scores(spark, data_dir("odd"), "idfa", out_dir, trees=10, seed=2).collect()
    keys = {(r["normalized"], r["id_type"]) for r in normalized_properties(tables.edges(spark, data_dir("odd")), "idfa").collect()}
    assert {(r["normalized"], r["id_type"]) for r in got} == keys and len(got) == len(keys)
    assert all(r["anomaly_proba"] is None or 0.5 < r["anomaly_proba"] <= 1.0 for r in got)
    assert all(r["normalized"] == r["normalized"].upper() for r in got)
