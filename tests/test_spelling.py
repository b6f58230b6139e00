"""Spelling features: the published expected values and brute-force definitions."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from idsift.functions.spelling import spelling_features, weighted_variance, with_spelling_features
from idsift.functions.spelling_batch import spelling_batch
from tests import brute

# Expected values: cleared id -> (frequency, alternating, periodicity, repetitions).
EXPECTED = {
    "aaaa": (0, 0, 3, 3),
    "abcdd": (0.24, 0.1875, 0, 0),
    "1234": (0, 0, 0, 0),
    "123444": (1, 0.24, 1, 1),
    "1212121": (12 / 49, -1, 10, 10),
    "123123123123": (0, -6 / 11, 24, 36),
    "12345": (0, 0, 0, 0),
    "123123ab123": (72 / 121, -0.4, 15, 6),
    "111111": (0, 0, 10, 10),
    "1234567890": (0, -2 / 9, 0, 0),
    "gfhjk": (0, -0.5, 0, 0),
    "asdasdasd": (0, -1.25, 12, 15),
    "SDASD": (0.16, -1.5, 2, 1),
    "ghjk": (0, 0, 0, 0),
    "": (0, 0, 0, 0),
    "a": (0, 0, 0, 0),
    "aa": (0, 0, 0, 0),
    "ba": (0, -2, 0, 0),
    "aaa": (0, 0, 1, 1),
    "яжяж": (0, -4 / 3, 2, 1),
    "a😀a😀b": (0.16, -1, 2, 1),
    "0" * 32: (0, 0, 465, 465),
}

FEATURES = ["frequency", "alternating", "periodicity", "repetitions"]


def _features(spark, values, engine="batch"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, s string")
    rows = spelling_features(df, "s", engine=engine).orderBy("k").collect()
    return [tuple(r[f] for f in FEATURES) for r in rows]


ENGINES = ["batch", "jvm"]


@pytest.mark.parametrize("engine", ENGINES)
def test_expected_values(spark, engine):
    got = _features(spark, list(EXPECTED), engine)
    for (value, want), have in zip(EXPECTED.items(), got):
        assert have == pytest.approx(want, rel=1e-12, abs=1e-12), value


@pytest.mark.parametrize("engine", ENGINES)
def test_null_text_gives_null_features(spark, engine):
    assert _features(spark, [None], engine) == [(None, None, None, None)]


def test_length_limit_gives_null_features(spark):
    df = spark.createDataFrame([("abcab",), ("ab",)], "s string")
    rows = {r["s"]: r for r in spelling_features(df, "s", max_length=3).collect()}
    assert rows["abcab"]["frequency"] is None and rows["abcab"]["repetitions"] is None
    assert rows["ab"]["frequency"] == 0.0


# Letters, digits, separators, Cyrillic, a combining accent, a precomposed letter,
# a zero-width space, full-width letters, CJK and emoji; '@' and '-' too.
ALPHABET = list("abcAB01@-. \n,\"'") + ["я", "ж", "́", "é", "​", "Ａ", "中", "😀", "🙂"]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=150))
def test_features_match_definitions(spark, values):
    got = _features(spark, values)
    assert got == _features(spark, values, "jvm")
    for v, have in zip(values, got):
        want = (brute.frequency(v), brute.alternating(v), brute.periodicity(v), brute.repetitions(v))
        assert have == pytest.approx(want, rel=1e-12, abs=1e-12), repr(v)


@pytest.mark.parametrize("engine", ENGINES)
def test_long_periodic_text(spark, engine):
    v = "4b063db2" * 40 + "x"
    got = _features(spark, [v], engine)[0]
    want = (brute.frequency(v), brute.alternating(v), brute.periodicity(v), brute.repetitions(v))
    assert got == pytest.approx(want, rel=1e-12)


def test_very_long_texts(spark):
    n = 20_000
    pairs = (n - 1) * (n - 2) / 2
    assert _features(spark, ["0" * n, "abcdd"]) == [(0.0, 0.0, pairs, pairs), pytest.approx((0.24, 0.1875, 0.0, 0.0))]


def test_only_the_features_asked_for_are_added(spark):
    df = spark.createDataFrame([("123123ab123",)], "s string")
    row = with_spelling_features(df, "s", features=["repetitions", "frequency"]).first()
    assert row.asDict() == {"s": "123123ab123", "repetitions": 6.0, "frequency": pytest.approx(72 / 121)}


def test_weighted_variance_of_array(spark):
    df = spark.createDataFrame([([1, 1, 1, 2], 5), ([], 0), ([3], 3)], "v array<int>, n int")
    got = [r[0] for r in df.select(weighted_variance(F.col("v"), F.col("n"))).collect()]
    assert got == pytest.approx([0.24, 0.0, 0.0], abs=1e-12)


def test_long_texts_equal_plain_definitions_and_take_seconds():
    rng = random.Random(4)
    for kinds, size in ((3, 300), (70, 700), (600, 900)):
        text = "".join(chr(0x4E00 + rng.randrange(kinds)) for _ in range(size))
        assert list(spelling_batch([text])[0]) == [getattr(brute, f)(text) for f in FEATURES]
    start = time.time()
    n = 200_000
    same, period = spelling_batch(["a" * n, ("abc" * n)[:n]])
    assert time.time() - start < 120
    assert (same[3], period[3]) == ((n - 1) * (n - 2) / 2, (n - 3) * (n - 4) / 2)
