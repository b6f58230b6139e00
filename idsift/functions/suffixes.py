"""Suffix arrays with common-prefix lengths, for many short sequences or a few long ones."""

from __future__ import annotations

import numpy as np


def suffix_ranks(values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of ``values``, and the ranks of all places by their first 1, 2, 4, 8... values.

    Two places have the same rank if those values agree. The last ranks are all different. Every
    list of ranks ends with one more, which equals no other. Only places that are still tied are
    sorted again. To treat several sequences at once, give them no value in common.
    """
    n = len(values)
    order = np.argsort(values, kind="stable")
    rank = np.full(n + 1, n, np.int64)
    place, key, step, levels = np.arange(n), values[order], 0, []
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
        rank[order[place]] = np.maximum.accumulate(np.where(new, place, 0))
        levels.append(rank.astype(np.int32) if n < 1 << 31 else rank.copy())
        tied = ~(new & np.append(new[1:], True)[: len(key)])
        place = place[tied]
        if not len(place):
            return order, levels
        step = max(1, 2 * step)
        some = order[place]
        key = rank[some] * (n + 1) + rank[some + step]
        within = np.argsort(key, kind="stable")
        order[place], key = some[within], key[within]


def common_length(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many values agree from ``a`` and ``b`` on, or with ``back`` right before them (``a < b``)."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = (a - length - (1 << k), b - length - (1 << k)) if back else (a + length, b + length)
        same = levels[k][np.maximum(x, 0)] == levels[k][np.maximum(y, 0)]
        length += np.where(same & (x >= 0), 1 << k, 0)
    return length
