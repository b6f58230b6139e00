"""Parsing of link counts stored as text, never failing the job on bad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = "[ \\t\\n\\r\\f\\u000B]*"
# Base-10 integer text: optional surrounding white space, optional sign, digits.
INTEGER_TEXT = f"^{_WS}[+-]?[0-9]+{_WS}$"
# Decimal text: sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = f"^{_WS}[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{_WS}$"
NAN_TEXT = f"^{_WS}(?i:nan){_WS}$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, f"^{_WS}|{_WS}$", "")


def parse_count(text: Column | str) -> Column:
    """Count text to bigint: '007' is 7, '-3' is -3; decimals, exponents, junk,
    empty text and values outside 64 bits give NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(INTEGER_TEXT), _strip(c).try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """Count text to double: decimals and exponents allowed, 'NaN' gives NaN, junk gives NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DECIMAL_TEXT), _strip(c).try_cast("double")).when(
        c.rlike(NAN_TEXT), F.lit(float("nan"))
    )
