"""Training sample and feature scaling for the outlier model.

The sample is a seeded Bernoulli draw from a hash of each row, so it does not depend on
partitioning, task order or retries (``DataFrame.sample`` does). The scaler statistics are
five means and five population deviations; they are the only values collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idsift.functions.random import hash_uniform
from idsift.types import FEATURES


def complete_features(features: tuple[str, ...] = FEATURES) -> Column:
    """True when every feature is present and a number (not NULL, not NaN)."""
    ok = F.lit(True)
    for f in features:
        ok = ok & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return ok


def training_flag(
    columns: list[str], rate: float, seed: int = 42, features: tuple[str, ...] = FEATURES
) -> Column:
    """True for the rows of a table with ``columns`` that belong to the training sample."""
    if not 0.0 <= rate <= 1.0:
        raise ValueError(f"training sample rate must lie in [0, 1], got {rate}")
    draw = hash_uniform(seed, "training-sample", *columns)
    return complete_features(features) & (draw < F.lit(float(rate)))


def training_sample(
    properties: DataFrame,
    rate: float,
    seed: int = 42,
    features: tuple[str, ...] = FEATURES,
) -> DataFrame:
    """Keep each complete row independently with probability ``rate``, without replacement.

    The draw hashes the whole row with the seed, so equal seeds give equal samples.
    """
    return properties.where(training_flag(properties.columns, rate, seed, features))


def scaler_fit(
    training: DataFrame, features: tuple[str, ...] = FEATURES, group_col: str | None = None
) -> DataFrame:
    """Mean and population standard deviation of each feature over the training rows.

    One row per feature (per group value when ``group_col`` is given); no rows when the
    training set is empty.
    """
    groups = [group_col] if group_col else []
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in features:
        aggs += [F.avg(f).alias(f"__mean_{f}"), F.stddev_pop(f).alias(f"__sd_{f}")]
    stats = (training.groupBy(*groups) if groups else training.groupBy()).agg(*aggs).where(F.col("__rows") > 0)
    stacked = stats.select(
        *groups,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.col("__rows").alias("rows"),
                        F.col(f"__mean_{f}").alias("mean"),
                        F.col(f"__sd_{f}").alias("stddev"),
                    )
                    for f in features
                ]
            )
        ).alias("s"),
    )
    return stacked.select(*groups, "s.feature", "s.rows", "s.mean", "s.stddev")


def scaler_stats(stats: DataFrame, group_col: str | None = None) -> dict:
    """Collect the statistics: ``{feature: (mean, stddev)}``, or ``{(group, feature): ...}``.

    The table has one row per feature and group, so this is model-sized.
    """
    out = {}
    for r in stats.collect():
        key = (r[group_col], r["feature"]) if group_col else r["feature"]
        out[key] = (r["mean"], r["stddev"])
    return out


def _scaled(col: Column, mean: float, sd: float | None) -> Column:
    sd = 1.0 if sd is None or sd == 0.0 else float(sd)
    return (col - F.lit(float(mean))) / F.lit(sd)


def scaler_apply(
    df: DataFrame,
    stats: dict,
    features: tuple[str, ...] = FEATURES,
    group_col: str | None = None,
) -> DataFrame:
    """``(x - mean) / stddev`` for each feature; a zero deviation counts as 1. NULL stays NULL.

    With ``group_col``, each row uses its own group's statistics; rows of a group without
    statistics get NULL features.
    """
    cols = {}
    if group_col is None:
        missing = [f for f in features if f not in stats]
        if missing:
            raise ValueError(f"no scaling statistics for {missing}")
        for f in features:
            cols[f] = _scaled(F.col(f), *stats[f])
    else:
        groups = sorted({g for g, _ in stats})
        for f in features:
            expr = None
            for g in groups:
                mean, sd = stats[(g, f)]
                branch = _scaled(F.col(f), mean, sd)
                cond = F.col(group_col) == F.lit(g)
                expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
            cols[f] = expr if expr is not None else F.lit(None).cast("double")
    return df.withColumns(cols)
