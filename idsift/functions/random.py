"""Seeded randomness from hashes, so draws do not depend on partitioning or task order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def hash_uniform(seed: int, purpose: str, *cols: Column | str) -> Column:
    """A number in [0, 1) fixed by the seed, a purpose tag and the given column values.

    Equal inputs always give equal draws; different purposes give independent draws.
    """
    parts = [F.lit(int(seed)), F.lit(purpose)] + [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(*parts)
    return h.bitwiseAND(F.lit(_MANTISSA)) / F.lit(float(1 << 53))
