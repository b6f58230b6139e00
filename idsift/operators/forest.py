"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) fitted and applied on Spark.

Fitting
    1. Every training row gets a seeded hash rank; the ``trees * max_samples`` best-ranked
       rows form the pool (a bounded top-k, so fitting cost does not grow with the table).
    2. Tree ``t`` takes a window of ``psi = min(max_samples, pool size)`` consecutive pool
       ranks starting at ``floor(t * pool / trees)``. The pool is a random permutation, so
       each window is a uniform sample without replacement; with a full pool the windows
       are disjoint.
    3. Trees grow in parallel, one ``applyInPandas`` group per tree. A node splits on a
       random non-constant feature at a uniform point between the node's minimum and
       maximum (``x <= threshold`` goes left). Growth stops at one row, at identical rows or
       at depth ``ceil(log2(max(psi, 2)))``. Nodes are numbered as a heap: root 1, children
       ``2k`` and ``2k + 1``.

Scoring
    The node table (at most ``trees * (2^(depth+1) - 1)`` rows) is collected and broadcast;
    ``mapInPandas`` walks each Arrow batch down all trees at once with NumPy. Groups (such as
    identifier types) each get their own forest (:class:`ForestSet`). A row's path length is its
    leaf depth plus ``c(leaf size)``, and ``score = 2^(-mean path / c(psi))``.
    ``anomaly_proba = (1 + score) / 2`` lies in (0.5, 1]; higher is more unusual.
"""

from __future__ import annotations

import hashlib
import math
from functools import reduce
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.functions.random import hash_uniform
from idsift.session import ship_package, spread_for_cpu
from idsift.types import FEATURES

EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType(), False),
        T.StructField("node", T.LongType(), False),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("feature", T.IntegerType(), False),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("size", T.IntegerType(), False),
        T.StructField("path_length", T.DoubleType(), True),
        T.StructField("psi", T.IntegerType(), False),
    ]
)

#: Stands for infinity where a split point is drawn.
LARGEST = 1e300


class EmptyTrainingSample(ValueError):
    """Raised when there is no row to fit the forest on."""


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """``c(m)``: mean path length of an unsuccessful search in a binary search tree of m rows."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def max_depth_for(psi: int) -> int:
    return int(math.ceil(math.log2(max(psi, 2))))


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on rows ``x``; returns (node, depth, feature, threshold, size, path).

    The tree grows one level at a time: the rows of every node at a depth are grouped
    together, their per-node minima and maxima come from one ``reduceat``, and all splits of
    the level are drawn at once (nodes in heap order, so draws are reproducible).
    """
    rows, width = x.shape
    node = np.ones(rows, dtype=np.int64)
    out: list[tuple] = []
    for depth in range(max_depth + 1):
        order = np.argsort(node, kind="stable")
        ids, starts, sizes = np.unique(node[order], return_index=True, return_counts=True)
        if ids.size == 0:
            break
        xs = x[order]
        # Infinite values split off like very large ones, at a finite point.
        lo = np.clip(np.minimum.reduceat(xs, starts, axis=0), -LARGEST, LARGEST)
        hi = np.clip(np.maximum.reduceat(xs, starts, axis=0), -LARGEST, LARGEST)
        varying = hi > lo
        can_split = (sizes > 1) & varying.any(axis=1) & (depth < max_depth)
        k = int(can_split.sum())
        feat = np.full(ids.size, -1, dtype=np.int64)
        thr = np.full(ids.size, np.nan)
        if k:
            counts = varying[can_split].sum(axis=1)
            pick = np.minimum((rng.random(k) * counts).astype(np.int64), counts - 1)
            # index of the pick-th varying feature of each splitting node
            ranks = np.cumsum(varying[can_split], axis=1) - 1
            chosen = np.argmax((ranks == pick[:, None]) & varying[can_split], axis=1)
            lo_f = lo[can_split, chosen]
            hi_f = hi[can_split, chosen]
            cut = lo_f + rng.random(k) * (hi_f - lo_f)
            cut = np.where(cut >= hi_f, lo_f, cut)
            feat[can_split] = chosen
            thr[can_split] = cut
        leaf_path = depth + average_path_length(sizes.astype(float))
        for i in range(ids.size):
            if feat[i] >= 0:
                out.append((int(ids[i]), depth, int(feat[i]), float(thr[i]), int(sizes[i]), None))
            else:
                out.append((int(ids[i]), depth, -1, None, int(sizes[i]), float(leaf_path[i])))
        if not k:
            break
        # Send each row of a splitting node left (x <= cut) or right; leaves' rows are done.
        pos = np.searchsorted(ids, node)
        f_row = feat[pos]
        moving = f_row >= 0
        go_right = np.zeros(rows, dtype=bool)
        go_right[moving] = x[moving, f_row[moving]] > thr[pos[moving]]
        node = np.where(moving, 2 * node + go_right, -1)
        keep = node > 0
        x, node, rows = x[keep], node[keep], int(keep.sum())
        if rows == 0:
            break
    return out


def _grow_group(seed: int, features: tuple[str, ...], group_col: str | None):
    def grow(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(key[-1])
        psi = int(pdf.shape[0])
        x = pdf[list(features)].to_numpy(dtype=float)
        entropy = [int(seed), tree]
        if group_col is not None:
            # Each group gets its own stream of draws, derived from its name.
            entropy.append(int.from_bytes(hashlib.sha256(str(key[0]).encode("utf-8")).digest()[:16], "little"))
        rng = np.random.default_rng(entropy)
        rows = grow_tree(x, rng, max_depth_for(psi))
        out = pd.DataFrame(rows, columns=["node", "depth", "feature", "threshold", "size", "path_length"])
        out.insert(0, "tree", tree)
        if group_col is not None:
            out.insert(0, group_col, key[0])
        out["psi"] = psi
        return out.astype(
            {"tree": "int32", "node": "int64", "depth": "int32", "feature": "int32", "size": "int32", "psi": "int32"}
        )

    return grow


def fit_forest_nodes(
    training: DataFrame,
    trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    features: tuple[str, ...] = FEATURES,
    group_col: str | None = None,
    group_values: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """Fit the forest on ``training`` and return its node table (see module docs).

    With ``group_col`` (for instance ``id_type``) and its ``group_values``, one independent
    forest is fitted per value, all in the same job; the node table then carries the column.
    """
    if trees < 1 or max_samples < 1:
        raise ValueError("trees and max_samples must be positive")
    groups = [group_col] if group_col else []
    feats = [F.col(f).cast("double").alias(f) for f in features]
    ranked = training.select(
        *groups, *feats, hash_uniform(seed, "forest-pool", *training.columns).alias("__h")
    )
    order = ["__h", *features]
    limit = trees * max_samples

    def pool(rows: DataFrame) -> DataFrame:
        # A bounded top-k by hash rank: each task keeps its best ``limit`` rows.
        top = rows.orderBy(*order).limit(limit)
        whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return top.withColumn("__pos", F.row_number().over(Window.orderBy(*order)) - 1).withColumn(
            "__n", F.count(F.lit(1)).over(whole)
        )

    if group_col:
        if group_values is None:
            raise ValueError("group_values are required with group_col")
        if not group_values:
            raise EmptyTrainingSample("no groups to fit")
        pools = [pool(ranked.where(F.col(group_col) == F.lit(g))) for g in group_values]
        pooled = reduce(DataFrame.unionByName, pools)
    else:
        pooled = pool(ranked)
    n, pos = F.col("__n"), F.col("__pos")
    psi = F.least(n, F.lit(max_samples))
    member = F.filter(
        F.sequence(F.lit(0), F.lit(trees - 1)),
        lambda t: F.pmod(pos - F.floor(t * n / F.lit(trees)).cast("long"), n) < psi,
    )
    assigned = pooled.select(*groups, F.explode(member).alias("tree"), *features)
    ship_package(training.sparkSession)
    schema = NODE_SCHEMA
    if group_col:
        schema = T.StructType([T.StructField(group_col, T.StringType(), True)] + NODE_SCHEMA.fields)
    # At most trees x max_samples rows per group: spread them so trees grow in parallel.
    tasks = max(1, min(trees * len(group_values or [1]), assigned.sparkSession.sparkContext.defaultParallelism))
    spread = assigned.repartition(tasks, *groups, "tree")
    return spread.groupBy(*groups, "tree").applyInPandas(
        _grow_group(seed, tuple(features), group_col), schema
    )


@dataclass
class ForestModel:
    """A fitted forest as dense per-tree heap arrays."""

    feature: np.ndarray  # (trees, slots) int, -1 for leaves and unused slots
    threshold: np.ndarray  # (trees, slots) float
    path_length: np.ndarray  # (trees, slots) float, path length of a leaf
    size: np.ndarray  # (trees, slots) int, training rows at the node
    max_depth: int
    psi: int
    features: tuple[str, ...] = FEATURES

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, features: tuple[str, ...] = FEATURES) -> "ForestModel":
        if nodes.empty:
            raise EmptyTrainingSample("the forest has no nodes; the training sample was empty")
        trees = int(nodes["tree"].max()) + 1
        max_depth = int(nodes["depth"].max())
        slots = 2 ** (max_depth + 1)
        feature = np.full((trees, slots), -1, dtype=np.int64)
        threshold = np.zeros((trees, slots), dtype=float)
        path = np.zeros((trees, slots), dtype=float)
        t = nodes["tree"].to_numpy(dtype=np.int64)
        k = nodes["node"].to_numpy(dtype=np.int64)
        feature[t, k] = nodes["feature"].to_numpy(dtype=np.int64)
        threshold[t, k] = nodes["threshold"].fillna(0.0).to_numpy(dtype=float)
        path[t, k] = nodes["path_length"].fillna(0.0).to_numpy(dtype=float)
        size = np.zeros((trees, slots), dtype=np.int64)
        size[t, k] = nodes["size"].to_numpy(dtype=np.int64)
        return cls(feature, threshold, path, size, max_depth, int(nodes["psi"].max()), tuple(features))

    def expected_lengths(self) -> np.ndarray:
        """Mean path length of the training rows that reach each node."""
        total = np.where(self.feature < 0, self.path_length * self.size, 0.0)
        for node in range(total.shape[1] // 2 - 1, 0, -1):
            total[:, node] += np.where(self.feature[:, node] >= 0, total[:, 2 * node] + total[:, 2 * node + 1], 0.0)
        return total / np.maximum(self.size, 1)

    @classmethod
    def from_node_table(cls, nodes: DataFrame, features: tuple[str, ...] = FEATURES) -> "ForestModel":
        """Collect a node table; its size is bounded by trees and depth, not by the data."""
        return cls.from_nodes(nodes.toPandas(), features)

    def isolation_score(self, x: np.ndarray) -> np.ndarray:
        """``2^(-mean path / c(psi))`` for each row of ``x``; 0.5 when psi is 1."""
        trees = self.feature.shape[0]
        rows = x.shape[0]
        if rows == 0:
            return np.zeros(0)
        tt = np.arange(trees)[:, None]
        rr = np.arange(rows)[None, :]
        k = np.ones((trees, rows), dtype=np.int64)
        for _ in range(self.max_depth):
            f = self.feature[tt, k]
            inner = f >= 0
            value = x[rr, np.where(inner, f, 0)]
            right = (value > self.threshold[tt, k]).astype(np.int64)
            k = np.where(inner, 2 * k + right, k)
        mean_path = self.path_length[tt, k].mean(axis=0)
        c = float(average_path_length(np.array([self.psi]))[0])
        if c == 0.0:
            return np.full(rows, 0.5)
        return np.power(2.0, -mean_path / c)

    def anomaly_proba(self, x: np.ndarray) -> np.ndarray:
        return (1.0 + self.isolation_score(x)) / 2.0

    def score(self, df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
        """Add ``anomaly_proba`` to every row of ``df`` (NULL when a feature is NULL or NaN)."""
        return ForestSet({None: self}, None, self.features).score(df)


def fit_forest(
    training: DataFrame,
    trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
    features: tuple[str, ...] = FEATURES,
) -> ForestModel:
    """Fit on executors and collect the bounded node table into a :class:`ForestModel`."""
    nodes = fit_forest_nodes(training, trees, max_samples, seed, features)
    return ForestModel.from_node_table(nodes, features)


@dataclass
class ForestSet:
    """One fitted forest per group value (for instance per identifier type)."""

    models: dict
    group_col: str = "id_type"
    features: tuple[str, ...] = FEATURES

    @classmethod
    def from_node_table(
        cls, nodes: DataFrame, group_col: str = "id_type", features: tuple[str, ...] = FEATURES
    ) -> "ForestSet":
        """Collect a grouped node table (bounded by groups x trees x nodes per tree)."""
        pdf = nodes.toPandas()
        models = {
            g: ForestModel.from_nodes(part.drop(columns=[group_col]), features)
            for g, part in pdf.groupby(group_col, sort=True)
        }
        return cls(models, group_col, tuple(features))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_proba`` to every row of ``df`` with the row's group model.

        Rows of a group without a model, or with a NULL or NaN feature, get NULL. The models
        are broadcast once; each Arrow batch is walked down the trees with NumPy inside
        ``mapInPandas``, a plan node of its own, so the feature columns it reads are
        materialised by the operator below it.
        """
        spark = df.sparkSession
        ship_package(spark)
        models = spark.sparkContext.broadcast(self.models)
        features = list(self.features)
        group_col = self.group_col
        schema = T.StructType(
            [f for f in df.schema.fields if f.name != "anomaly_proba"]
            + [T.StructField("anomaly_proba", T.DoubleType(), True)]
        )
        names = schema.fieldNames()

        def apply(batches):
            for pdf in batches:
                x = np.column_stack(
                    [pd.to_numeric(pdf[f], errors="coerce").to_numpy(dtype=float, na_value=np.nan) for f in features]
                ) if len(pdf) else np.zeros((0, len(features)))
                ok = ~np.isnan(x).any(axis=1) if len(pdf) else np.zeros(0, dtype=bool)
                out = np.full(len(pdf), np.nan)
                keys = pdf[group_col].to_numpy(dtype=object) if group_col else None
                for key, model in models.value.items():
                    mask = ok if group_col is None else ok & (keys == key)
                    if mask.any():
                        out[mask] = model.anomaly_proba(x[mask])
                proba = pd.array(out, dtype="Float64")
                proba[np.isnan(out)] = pd.NA
                pdf = pdf.assign(anomaly_proba=proba)
                yield pdf[names]

        return spread_for_cpu(df).mapInPandas(apply, schema)
