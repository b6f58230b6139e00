"""Isolation Forest invariants: tree shape, hand-computed scores, determinism, edge cases."""

import math

import numpy as np
import pandas as pd
import pytest

from idsift.operators.forest import (
    EmptyTrainingSample,
    ForestModel,
    average_path_length,
    fit_forest,
    fit_forest_nodes,
    grow_tree,
    max_depth_for,
)
from idsift.types import FEATURES


def test_average_path_length():
    got = average_path_length(np.array([0, 1, 2, 3, 256]))
    assert got[0] == 0 and got[1] == 0 and got[2] == 1
    assert got[3] == pytest.approx(2 * (math.log(2) + 0.5772156649015329) - 4 / 3)
    assert got[4] == pytest.approx(2 * (math.log(255) + 0.5772156649015329) - 2 * 255 / 256)


def test_tree_shape():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(256, 5))
    x[:40] = x[0]  # identical rows stop splitting
    nodes = grow_tree(x, np.random.default_rng([1, 2]), max_depth_for(256))
    leaves = [n for n in nodes if n[2] == -1]
    assert sum(n[4] for n in leaves) == 256
    assert max(n[1] for n in nodes) <= 8
    by_id = {n[0]: n for n in nodes}
    for node, depth, feature, threshold, size, path in nodes:
        if feature >= 0:
            assert by_id[2 * node][4] + by_id[2 * node + 1][4] == size
        else:
            assert path == pytest.approx(depth + average_path_length(np.array([size]))[0])


def test_hand_built_tree_scores():
    # One tree: the root splits feature 0 at 0.5; the left leaf holds 3 rows, the right 1.
    nodes = pd.DataFrame(
        {
            "tree": [0, 0, 0],
            "node": [1, 2, 3],
            "depth": [0, 1, 1],
            "feature": [0, -1, -1],
            "threshold": [0.5, None, None],
            "size": [4, 3, 1],
            "path_length": [None, 1 + average_path_length(np.array([3]))[0], 1.0],
            "psi": [4, 4, 4],
        }
    )
    m = ForestModel.from_nodes(nodes)
    x = np.array([[0.1, 0, 0, 0, 0], [0.9, 0, 0, 0, 0]])
    c4 = average_path_length(np.array([4]))[0]
    left = 1 + average_path_length(np.array([3]))[0]
    want = [(1 + 2 ** (-left / c4)) / 2, (1 + 2 ** (-1 / c4)) / 2]
    assert m.anomaly_proba(x) == pytest.approx(want)


def _frame(spark, x):
    pdf = pd.DataFrame(x, columns=list(FEATURES))
    pdf.insert(0, "id", [f"id{i}" for i in range(len(pdf))])
    pdf.insert(1, "id_type", "login")
    return spark.createDataFrame(pdf)


def test_planted_outliers_rank_high(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 5))
    x[:5] += 12.0  # five far-away rows
    df = _frame(spark, x)
    model = fit_forest(df, trees=100, max_samples=256, seed=7)
    scored = model.score(df).toPandas().sort_values("anomaly_proba", ascending=False)
    assert set(scored["id"].head(5)) == {f"id{i}" for i in range(5)}
    assert scored["anomaly_proba"].between(0.5, 1.0, inclusive="right").all()


def test_same_seed_same_forest_whatever_the_partitioning(spark):
    rng = np.random.default_rng(4)
    df = _frame(spark, rng.normal(size=(900, 5)))
    a = fit_forest_nodes(df.repartition(1), trees=20, seed=11).toPandas()
    b = fit_forest_nodes(df.repartition(7), trees=20, seed=11).toPandas()
    key = ["tree", "node"]
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True))
    assert a.groupby("tree")["psi"].first().eq(256).all()
    leaf_sizes = a[a["feature"] < 0].groupby("tree")["size"].sum()
    assert leaf_sizes.eq(256).all()


def test_small_and_degenerate_inputs(spark):
    one = _frame(spark, np.ones((1, 5)))
    m = fit_forest(one, trees=5)
    assert m.psi == 1
    assert m.anomaly_proba(np.ones((2, 5))) == pytest.approx([0.75, 0.75])
    same = _frame(spark, np.ones((30, 5)))
    m = fit_forest(same, trees=5)
    assert len(set(np.round(m.anomaly_proba(np.ones((3, 5))), 12))) == 1
    const = np.random.default_rng(5).normal(size=(50, 5))
    const[:, 2] = 4.0
    m = fit_forest(_frame(spark, const), trees=10)
    assert np.all(m.feature[m.feature >= 0] != 2)
    empty = _frame(spark, np.ones((1, 5))).limit(0)
    with pytest.raises(EmptyTrainingSample):
        fit_forest(empty, trees=3)
