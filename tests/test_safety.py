"""Runs repeated in one folder, tables stored as folders, rows out of order and large counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from idsift.jobs import tables
from idsift.operators.forest import EmptyTrainingSample
from idsift.operators.graph import variance_of_counts
from idsift.operators.sketches import approx_top_hubs
from idsift.plans.maintenance import incremental_neighbour_counts
from idsift.plans.scoring import OutputExists, ScoreParams, ScoreRun
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def edges(spark):
    return tables.edges(spark, data_dir(SMALL)).cache()


def test_a_folder_never_mixes_runs(spark, edges, out_dir):
    few = ScoreParams(trees=5, seed=1)
    part = edges.where(F.pmod(F.xxhash64("id"), F.lit(2)) == 0)
    first = ScoreRun(spark, out_dir, ("login",), few).run(part).collect()
    assert_same_rows(ScoreRun(spark, out_dir, ("login",), few).run(part).collect(), first)
    for params, rows in ((ScoreParams(trees=5, seed=2), part), (few, edges)):
        with pytest.raises(OutputExists):
            ScoreRun(spark, out_dir, ("login",), params).run(rows)
        assert_same_rows(ScoreRun(spark, out_dir, ("login",), few).scores().collect(), first)
    fresh = ScoreRun(spark, f"{out_dir}-fresh", ("login",), few).run(edges).collect()
    assert_same_rows(ScoreRun(spark, out_dir, ("login",), few).run(edges, replace=True).collect(), fresh)
    assert_same_rows(ScoreRun(spark, out_dir, ("login",), few).scores().collect(), fresh)


def test_an_empty_training_sample_fails_and_can_be_retried(spark, edges, out_dir):
    with pytest.raises(EmptyTrainingSample):
        ScoreRun(spark, out_dir, ("login",), ScoreParams(trees=5, training_sample_rate=0.0)).run(edges)
    assert ScoreRun(spark, out_dir, ("login",), ScoreParams(trees=5)).run(edges).count() > 0
    with pytest.raises(EmptyTrainingSample):
        ScoreRun(spark, f"{out_dir}-none", ("no such type",), ScoreParams(trees=5)).run(edges)


def test_variance_holds_for_large_counts(spark):
    rows = [("equal", "t", 1_000_003)] * 3011 + [("apart", "t", 10**12), ("apart", "t", 10**12 + 10**6), ("known", "t", 2), ("known", "t", 3)]
    got = {r["id"]: r["link_variance"] for r in variance_of_counts(spark.createDataFrame(rows, "id string, id_type string, v long")).collect()}
    assert got["equal"] == 0.0 and got["known"] == pytest.approx(0.24)
    assert got["apart"] == pytest.approx(2.5e11, rel=1e-6)


@pytest.mark.parametrize("share", [0.01, 0.001])
def test_all_hubs_above_a_share_are_found(edges, share):
    known = edges.where("id is not null")
    n = known.count()
    counts = {(r["id"], r["id_type"]): r["count"] for r in known.groupBy("id", "id_type").count().collect()}
    got = {(r["id"], r["id_type"]): r["approx_rows"] for r in approx_top_hubs(edges, share).collect()}
    assert {k for k, c in counts.items() if c >= share * n} <= set(got)
    assert all(counts[k] >= share / 2 * n and abs(counts[k] - rows) <= 0.1 * share * n for k, rows in got.items())


def test_infinite_counts_are_scored(spark):
    from idsift.operators.forest import fit_forest

    rows = [(float(i), 1.0) for i in range(50)] + [(float("inf"), 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    scored = fit_forest(df, trees=20, features=("a", "b")).score(df)
    assert scored.filter("anomaly_proba is null").count() == 0
    assert scored.orderBy(F.desc("anomaly_proba")).first()["a"] == float("inf")
