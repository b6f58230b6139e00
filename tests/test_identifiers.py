"""Identifier forms, patterns, validation and count parsing on hand-built odd values."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from idsift.functions.counts import parse_count, parse_decimal
from idsift.functions.identifiers import (
    clear_id,
    device_id_match,
    email_match,
    id_family,
    invalid_reason,
    normalize_id,
    tag_id,
)
from idsift.operators import validation


def _one(spark, col_fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col_fn(F.col("v"))).collect()]


def test_device_id_pattern(spark):
    values = [
        "ABCDEF01-2345-6789-ABCD-" + "F" * 16,  # longer last group still matches
        "ABCDEF01-2345-6789-ABCD-" + "G" * 16,
        "0123456789",
        "abcdef01-2345-6789-abcd-ef0123456789",  # lower case
        "{ABCDEF01-2345-6789-ABCD-EF0123456789}",
        " ABCDEF01-2345-6789-ABCD-EF0123456789",
        "xABCDEF01-2345-6789-ABCD-EF0123456789",
        "ABCDEF0123456789ABCDEF0123456789",
        None,
    ]
    assert _one(spark, device_id_match, values) == [True, False, False, False, False, False, False, False, None]


def test_email_pattern(spark):
    values = ["a@b.c", "some-word", "a@b.c@d", "@a@b.c", "a@b", "ab", "x y\n@b.c", "A@B.C", "a@@b.c"]
    assert _one(spark, email_match, values) == [True, False, True, False, False, False, True, True, False]


def test_forms_and_family(spark):
    # Made-up identifiers covering the odd shapes the graph holds.
    rows = [
        ("ab-cd-ef", "idfa"),
        ("ab-cd-ef", "IDFA"),
        ("@lead", "email"),
        ("a@b@c", "login"),
        ("007", "login"),
        ('o"quote', "other"),
        (None, "gaid"),
        ("x", None),
    ]
    df = spark.createDataFrame(rows, "id string, id_type string")
    got = df.select(
        normalize_id("id", "id_type").alias("n"),
        clear_id("id", "id_type").alias("c"),
        id_family("id_type").alias("f"),
        tag_id("id", "lbl").alias("t"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("AB-CD-EF", "ABCDEF", "device", "ab-cd-ef lbl"),
        ("ab-cd-ef", "ab-cd-ef", "unknown", "ab-cd-ef lbl"),
        ("@lead", "", "human", "@lead lbl"),
        ("a@b@c", "a", "human", "a@b@c lbl"),
        ("007", "007", "human", "007 lbl"),
        ('o"quote', 'o"quote', "unknown", 'o"quote lbl'),
        (None, None, "device", None),
        ("x", "x", "unknown", "x lbl"),
    ]


def test_invalid_reason(spark):
    rows = [
        ("abcdef01-2345-6789-abcd-ef0123456789", "idfa"),  # lower case is valid after upper-casing
        ("abc", "gaid"),
        ("a@b.c", "email"),
        ("a@b", "email"),
        ("anything at all", "login"),
        ("a@b.c", "Email"),
        ("a@b.c", "other"),
    ]
    df = spark.createDataFrame(rows, "id string, id_type string")
    got = [r[0] for r in df.select(invalid_reason("id", "id_type")).collect()]
    assert got == [None, "bad_device_id", None, "bad_email", None, "unknown_type", "unknown_type"]


def test_validate_ids_distinct_and_non_null(spark):
    rows = [("a@b.c", "email"), ("a@b.c", "email"), (None, "email"), ("x", None), ("x", "login")]
    df = spark.createDataFrame(rows, "id string, id_type string")
    got = sorted(tuple(r) for r in validation.validate_ids(df).collect())
    assert got == [("a@b.c", "email", True, None), ("x", "login", True, None)]


def test_parse_count(spark):
    values = ["007", "-3", " 5 ", "+5", "1e2", "3.0", "n/a", "12a", "", None, "99999999999999999999", "NaN", "\t42\n"]
    assert _one(spark, parse_count, values) == [7, -3, 5, 5, None, None, None, None, None, None, None, None, 42]


def test_parse_decimal(spark):
    values = ["1e2", "3.0", " 7 ", "-0.5", ".5", "NaN", "12a", "", None, "inf", "1d", "007"]
    got = _one(spark, parse_decimal, values)
    assert got[:5] == [100.0, 3.0, 7.0, -0.5, 0.5]
    assert math.isnan(got[5])
    assert got[6:11] == [None, None, None, None, None]
    assert got[11] == 7.0


@pytest.mark.parametrize("text,expected", [("1", 1), ("-0", 0), ("00", 0)])
def test_parse_count_small(spark, text, expected):
    assert _one(spark, parse_count, [text]) == [expected]


def test_strict_validation_fails_on_invalid_ids(spark):
    ok = spark.createDataFrame([("a@b.c", "email"), ("x", "login")], "id string, id_type string")
    assert validation.validate_ids(ok, strict=True).count() == 2
    bad = spark.createDataFrame([("not-an-email", "email")], "id string, id_type string")
    with pytest.raises(Exception, match="invalid identifier"):
        validation.validate_ids(bad, strict=True).collect()


def test_profile_without_features(spark):
    from idsift.operators.properties import profile_ids

    reqs = spark.createDataFrame([(1, "AB-cd", "idfa", "signup")], "request_id long, id string, id_type string, channel string")
    row = profile_ids(reqs, None, with_features=False).collect()[0]
    assert (row["normalized"], row["cleared"], row["frequency"], row["neighbours_number"]) == ("AB-CD", "ABCD", None, None)


def _count_reference(text):
    """Plain definition: optional surrounding white space, optional sign, base-10 digits,
    within 64 bits; anything else is NULL."""
    import re

    if text is None or not re.fullmatch(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*", text):
        return None
    value = int(text.strip(" \t\n\r\f\v"))
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=list("0123456789+-. eE\tna"), max_size=22), min_size=1, max_size=200))
def test_parse_count_matches_definition(spark, values):
    got = _one(spark, parse_count, values)
    assert got == [_count_reference(v) for v in values]
