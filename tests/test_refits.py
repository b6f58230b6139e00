"""Refitting a model when the scores of arriving ids drift. All ids are made up for these tests."""

import datetime as dt
import os
import random

import numpy as np
from idsift.streaming.refits import largest_gap


def test_largest_gap_equals_all_comparisons(spark):
    rng = np.random.default_rng(1)
    new, old = np.round(rng.random(300), 2), np.round(rng.random(200) ** 1.3, 2)
    rows = [(float(x), True) for x in new] + [(float(x), False) for x in old]
    want = max(abs((new <= x).mean() - (old <= x).mean()) for x in [*new, *old])
    assert abs(largest_gap(spark.createDataFrame(rows, "score double, is_new boolean")) - want) < 1e-12
