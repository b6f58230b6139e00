"""What each feature adds to an identifier's anomaly score, along its paths through the forest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from idsift.operators.forest import ForestSet, average_path_length
from idsift.session import ship_package, spread_for_cpu

#: Credits that are closer to each other, or to zero, than this count as equal.
SAME = 1e-9


def path_credits(feature: np.ndarray, threshold: np.ndarray, expected: np.ndarray, x: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean path length of each row of ``x``, and the mean credit of each feature.

    ``expected`` is the mean path length of the training rows at each node. A split credits its
    feature with the change from the node to the child that the row goes to.
    """
    trees, rows = np.arange(len(feature))[:, None], np.arange(len(x))[None, :]
    at = np.ones((len(feature), len(x)), np.int64)
    credits = np.zeros((len(x), x.shape[1]))
    for _ in range(depth):
        split = feature[trees, at]
        right = x[rows, np.maximum(split, 0)] > threshold[trees, at]
        below = np.where(split >= 0, 2 * at + right, at)
        change = expected[trees, below] - expected[trees, at]
        for f in range(x.shape[1]):
            credits[:, f] += np.where(split == f, change, 0.0).sum(axis=0)
        at = below
    return expected[trees, at].mean(axis=0), credits / len(feature)


def explain_scores(properties: DataFrame, forests: ForestSet) -> DataFrame:
    """Score every row of the model's inputs and credit the features.

    Returns ``id``, ``id_type``, ``anomaly_proba``, ``path_length`` (mean over the trees),
    ``base`` (mean expected length at the roots), a credit per feature, and ``reason``, the feature with
    the lowest one. ``base`` and the credits add up to ``path_length``; negative credits make an id more
    unusual. All but ``id`` and ``id_type`` are NULL for rows with a NULL or NaN feature.
    """
    spark, features = properties.sparkSession, list(forests.features)
    ship_package(spark)
    models = spark.sparkContext.broadcast(forests.models)  # bounded by types, trees and depth
    numbers = ["anomaly_proba", "path_length", "base", *features]

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = rows[features].to_numpy(float, na_value=np.nan)
            whole = ~np.isnan(x).any(axis=1)
            out = np.full((len(rows), len(numbers)), np.nan)
            reason = np.full(len(rows), None, object)
            for id_type, model in models.value.items():
                own = whole & (rows["id_type"].to_numpy(object) == id_type)
                if own.any():
                    expected = model.expected_lengths()
                    length, credits = path_credits(model.feature, model.threshold, expected, x[own], model.max_depth)
                    usual = float(average_path_length(np.array([model.psi]))[0])
                    proba = (1.0 + (np.power(2.0, -length / usual) if usual else 0.5)) / 2.0
                    out[own] = np.column_stack([np.broadcast_to(proba, length.shape), length, np.full(len(length), expected[:, 1].mean()), credits])
                    lowest = credits.min(axis=1)
                    first = (credits <= lowest[:, None] + SAME).argmax(axis=1)
                    reason[own] = np.where(lowest < -SAME, np.array(features, object)[first], None)
            told = pd.DataFrame(out, columns=numbers).astype("Float64")
            yield pd.concat([rows[["id", "id_type"]].reset_index(drop=True), told.mask(np.isnan(out)), pd.Series(reason, name="reason")], axis=1)

    schema = "id string, id_type string, " + ", ".join(f"{n} double" for n in numbers) + ", reason string"
    return spread_for_cpu(properties.select("id", "id_type", *features)).mapInPandas(explain, schema)
