"""Identifier forms and checks as Column expressions.

An identifier is an ``(id, id_type)`` pair. Types are compared exactly: ``'IDFA'`` or
``' login'`` are not known types. Three forms exist: the raw value, the normalised value
(device ids upper-cased) and the cleared value on which spelling features are measured.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idsift.types import DEVICE_TYPES, EMAIL, HUMAN_TYPES, LOGIN

# An upper-case advertising-id UUID (8-4-4-4-12 hex digits) at the start of the value.
# The match is a prefix match: a longer last group still matches.
DEVICE_ID_PATTERN = "^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}"
# An email shape at the start of the value: text, '@', text, '.', text, no '@' in any text.
EMAIL_PATTERN = "^[^@]+@[^@]+[.][^@]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_device_type(id_type: Column | str) -> Column:
    return _col(id_type).isin(*DEVICE_TYPES)


def is_human_type(id_type: Column | str) -> Column:
    return _col(id_type).isin(*HUMAN_TYPES)


def id_family(id_type: Column | str) -> Column:
    """'device' for idfa/gaid, 'human' for email/login, 'unknown' for anything else (NULL too)."""
    t = _col(id_type)
    return (
        F.when(is_device_type(t), F.lit("device"))
        .when(is_human_type(t), F.lit("human"))
        .otherwise(F.lit("unknown"))
    )


def normalize_id(id_col: Column | str, id_type: Column | str) -> Column:
    """Device ids upper-cased; every other value unchanged (no trimming)."""
    i = _col(id_col)
    return F.when(is_device_type(id_type), F.upper(i)).otherwise(i)


def clear_id(id_col: Column | str, id_type: Column | str) -> Column:
    """The form spelling features are measured on.

    Human ids keep the text before the first '@'; device ids are upper-cased and lose every
    '-'; values of any other type are kept raw.
    """
    i = _col(id_col)
    return (
        F.when(is_human_type(id_type), F.substring_index(i, "@", 1))
        .when(is_device_type(id_type), F.replace(F.upper(i), F.lit("-"), F.lit("")))
        .otherwise(i)
    )


def device_id_match(value: Column | str) -> Column:
    """True when the value starts with an upper-case advertising-id UUID."""
    return _col(value).rlike(DEVICE_ID_PATTERN)


def email_match(value: Column | str) -> Column:
    """True when the value starts with an email-address shape."""
    return _col(value).rlike(EMAIL_PATTERN)


def invalid_reason(id_col: Column | str, id_type: Column | str) -> Column:
    """NULL for a valid identifier, else why it fails the rule of its type.

    Device ids are upper-cased before the check; emails are checked raw; logins always pass;
    any other type value fails as 'unknown_type'.
    """
    i, t = _col(id_col), _col(id_type)
    return (
        F.when(is_device_type(t), F.when(~device_id_match(F.upper(i)), F.lit("bad_device_id")))
        .when(t == F.lit(EMAIL), F.when(~email_match(i), F.lit("bad_email")))
        .when(t == F.lit(LOGIN), F.lit(None).cast("string"))
        .otherwise(F.lit("unknown_type"))
    )


def tag_id(id_col: Column | str, label: str) -> Column:
    """The raw id, one space, then the label; NULL for a NULL id."""
    return F.concat(_col(id_col), F.lit(" " + label))
