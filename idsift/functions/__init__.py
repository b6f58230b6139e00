"""Column expressions built from Spark's own functions, so they run inside the JVM."""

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
from idsift.functions.random import hash_uniform
from idsift.functions.spelling import code_points, spelling_features, weighted_variance

__all__ = [
    "clear_id",
    "code_points",
    "device_id_match",
    "email_match",
    "hash_uniform",
    "id_family",
    "invalid_reason",
    "normalize_id",
    "parse_count",
    "parse_decimal",
    "spelling_features",
    "tag_id",
    "weighted_variance",
]
