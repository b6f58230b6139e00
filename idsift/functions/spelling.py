"""Spelling features of an identifier's cleared form.

The column functions here are Spark higher-order functions over an array of code points;
:func:`with_spelling_features` adds all four to a DataFrame, by default through the batched
NumPy engine of :mod:`idsift.functions.spelling_batch` (same values, much less CPU).

All four features work on the code points of the text (case-sensitive, no Unicode
normalisation). Sums are kept in 64-bit integers and divided once, so results are exact
rationals rounded once to double.

* frequency   - how unevenly characters are used: ``sum(c^3)/n - (sum(c^2)/n)^2`` over the
  occurrence count ``c`` of each distinct code point.
* alternating - mix of rises and falls between adjacent code points:
  ``(u - d)/m - ((u + d)/m)^2`` with ``m = n - 1`` pairs, ``u`` rises and ``d`` falls.
* periodicity - for each stride ``j`` in 2..n-1, the positions whose character already
  appeared at the same offset modulo ``j``: ``sum_j (n - #distinct (p mod j, s[p]))``.
* repetitions - repeated substrings of every length 2..n-1, overlaps included:
  ``sum_L (n - L + 1 - #distinct substrings of length L)``.

Repetitions uses the suffix-order identity: sorting the suffixes of ``s`` and taking the
longest common prefix ``lcp`` of each adjacent pair gives ``sum(max(lcp - 1, 0))``, which
is quadratic in the length instead of cubic.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idsift.session import ship_package, spread_for_cpu
from idsift.types import SPELLING_FEATURES

# Code points are below 2^21, so (offset, code point) pairs pack into one long.
_CODE_POINT_SPACE = 1 << 21


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(text: Column | str) -> Column:
    """The text as an array of Unicode code points (empty for empty text, NULL for NULL)."""
    return F.transform(F.split(_col(text), ""), lambda ch: F.ascii(ch))


def _long(x: Column) -> Column:
    return x.cast("long")


def frequency(codes: Column) -> Column:
    """How unevenly the code points are used (0 with fewer than two distinct ones)."""
    n = _long(F.size(codes))
    counts = F.transform(F.array_distinct(codes), lambda d: F.size(F.filter(codes, lambda x: x == d)))

    def moments(cs: Column) -> Column:
        s2 = F.aggregate(cs, F.lit(0).cast("long"), lambda acc, c: acc + _long(c) * c)
        s3 = F.aggregate(cs, F.lit(0).cast("long"), lambda acc, c: acc + _long(c) * c * c)
        return (n * s3 - s2 * s2) / (n * n)

    return F.when(n == 0, F.lit(0.0)).otherwise(_let(counts, moments))


def alternating(codes: Column) -> Column:
    """Mix of rises and falls between adjacent code points (0 below two code points)."""
    n = F.size(codes)
    steps = F.transform(
        F.slice(codes, 2, F.greatest(n - 1, F.lit(0))), lambda x, i: F.signum(x - F.get(codes, i))
    )
    m = _long(n) - 1

    def mix(st: Column) -> Column:
        u = _long(F.size(F.filter(st, lambda v: v > 0)))
        d = _long(F.size(F.filter(st, lambda v: v < 0)))
        return (m * (u - d) - (u + d) * (u + d)) / (m * m)

    return F.when(n < 2, F.lit(0.0)).otherwise(_let(steps, mix))


def periodicity(codes: Column) -> Column:
    """Code points recurring at the same offset for each stride 2..n-1 (0 below three)."""
    n = F.size(codes)
    per_stride = F.aggregate(
        F.sequence(F.lit(2), n - 1),
        F.lit(0).cast("long"),
        lambda acc, j: acc
        + _long(n)
        - F.size(
            F.array_distinct(
                F.transform(codes, lambda c, p: _long(p % j) * _CODE_POINT_SPACE + c)
            )
        ),
    )
    return F.when(n < 3, F.lit(0.0)).otherwise(per_stride.cast("double"))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression referenced inside a lambda is evaluated again for every element; binding
    it to a lambda variable first evaluates it once per row.
    """
    return F.get(F.transform(F.array(value), body), 0)


def repetitions(codes: Column) -> Column:
    """Repeated substrings of every length 2..n-1, overlaps included (0 below three)."""
    n = F.size(codes)
    suffixes = F.sort_array(F.transform(F.sequence(F.lit(1), n), lambda i: F.slice(codes, i, n)))

    def total(sorted_suffixes: Column) -> Column:
        # Longest common prefix minus one of each adjacent pair of sorted suffixes.
        return F.aggregate(
            F.sequence(F.lit(1), n - 1),
            F.lit(0).cast("long"),
            lambda acc, k: acc
            + F.greatest(
                F.array_position(
                    F.zip_with(
                        F.get(sorted_suffixes, k - 1),
                        F.get(sorted_suffixes, k),
                        lambda x, y: x.eqNullSafe(y),
                    ),
                    False,
                )
                - 2,
                F.lit(0).cast("long"),
            ),
        )

    return F.when(n < 3, F.lit(0.0)).otherwise(_let(suffixes, total).cast("double"))


def _batch_udf(features: Sequence[str]):
    from idsift.functions.spelling_batch import spelling_batch

    @F.pandas_udf(", ".join(f"{f} double" for f in features))
    def batch_features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(spelling_batch(texts.tolist(), features), columns=list(features))

    return batch_features


def with_spelling_features(
    df: DataFrame,
    text: str,
    prefix: str = "",
    max_length: int | None = None,
    engine: str = "batch",
    features: Sequence[str] = SPELLING_FEATURES,
) -> DataFrame:
    """Add the ``features`` of column ``text``, by default all four.

    NULL text gives NULL features. With ``max_length``, texts longer than that many code points
    also get NULL features, which bounds the quadratic cost of the last two.

    ``engine='batch'`` (the default) computes a whole Arrow batch at a time with NumPy;
    ``engine='jvm'`` uses the Spark expressions of this module. Both give identical values.
    """
    df = spread_for_cpu(df)
    keep = F.col(text).isNotNull()
    if max_length is not None:
        keep = keep & (F.length(F.col(text)) <= F.lit(int(max_length)))
    if engine == "jvm":
        staged = df.withColumn("__codes", F.when(keep, code_points(text)))
        methods = {"frequency": frequency, "alternating": alternating, "periodicity": periodicity, "repetitions": repetitions}
        values = {f: methods[f](F.col("__codes")) for f in features}
    elif engine == "batch":
        ship_package(df.sparkSession)
        staged = df.withColumn("__batch", _batch_udf(features)(F.when(keep, F.col(text))))
        values = {f: F.col(f"__batch.{f}") for f in features}
    else:
        raise ValueError(f"unknown engine {engine!r}; use 'batch' or 'jvm'")
    return staged.withColumns({f"{prefix}{f}": F.when(keep, v) for f, v in values.items()}).drop("__codes", "__batch")


def spelling_features(
    df: DataFrame, text: str, max_length: int | None = None, engine: str = "batch"
) -> DataFrame:
    """Alias of :func:`with_spelling_features` without a prefix."""
    return with_spelling_features(df, text, max_length=max_length, engine=engine)


def weighted_variance(values: Column, total: Column) -> Column:
    """The self-weighted variance ``sum(v^3)/N - (sum(v^2)/N)^2`` of an integer array.

    Each value is its own weight; with non-negative values summing to ``N`` it is a true
    variance. An empty array gives 0.
    """
    s2 = F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + _long(v) * v)
    s3 = F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + _long(v) * v * v)
    n = _long(total)
    return F.when((F.size(values) == 0) | (n == 0), F.lit(0.0)).otherwise((n * s3 - s2 * s2) / (n * n))
