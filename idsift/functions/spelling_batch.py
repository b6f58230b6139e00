"""Spelling features for a batch of texts at once, with NumPy.

Same definitions and the same integer arithmetic as :mod:`idsift.functions.spelling`; this
version runs inside an Arrow-batched pandas UDF, computes only the features asked for and works
the same way for texts of any length. Memory grows in proportion to the text.

Texts of similar length are padded to a common one (padding gets distinct negative codes, so it
never matches anything). With ``match(m, p)`` for equal code points at ``p`` and ``p - m``:

* frequency comes from run lengths of the sorted code points;
* periodicity counts ``p`` at stride ``j`` when some multiple ``m`` of ``j`` has a match;
* repetitions: a common prefix of ``k`` code points between neighbours of the suffix array repeats
  one substring of each length from 2 to ``k``, so it is the sum of ``max(k - 1, 0)``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from idsift.functions.suffixes import common_length, suffix_ranks
from idsift.types import SPELLING_FEATURES

#: Padded code points that are worked on together.
_CELLS = 200_000
#: Up to this length, the products of sums fit into 64 bits.
_EXACT_LENGTH = 50_000
#: Longer texts are searched for periods one at a time.
_LONG = 256


def _codes(texts: list[str], width: int) -> np.ndarray:
    out = -1 - np.tile(np.arange(width, dtype=np.int32), (len(texts), 1))
    for i, t in enumerate(texts):
        if t:
            out[i, : len(t)] = np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32)
    return out


def _ratio(top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    return (top / np.maximum(bottom, 1)).astype(float)


def _frequency(c: np.ndarray, n: np.ndarray) -> np.ndarray:
    s, at = np.sort(c, axis=1), np.arange(c.shape[1])
    new = np.ones((len(c), c.shape[1] + 1), bool)
    new[:, 1:-1] = s[:, 1:] != s[:, :-1]
    first = np.maximum.accumulate(np.where(new[:, :-1], at, 0), axis=1)
    last = np.minimum.accumulate(np.where(new[:, 1:], at + 1, c.shape[1])[:, ::-1], axis=1)[:, ::-1]
    k = np.where(s >= 0, last - first, 0)
    s2, s3 = k.sum(axis=1), (k * k).sum(axis=1)
    if c.shape[1] > _EXACT_LENGTH:
        n, s2, s3 = (x.astype(object) for x in (n, s2, s3))
    return _ratio(n * s3 - s2 * s2, n * n)


def _alternating(c: np.ndarray, n: np.ndarray) -> np.ndarray:
    pair = np.arange(c.shape[1] - 1) < (n - 1)[:, None]
    up = (pair & (c[:, 1:] > c[:, :-1])).sum(axis=1)
    down = (pair & (c[:, 1:] < c[:, :-1])).sum(axis=1)
    pairs = np.maximum(n - 1, 0)
    return _ratio(pairs * (up - down) - (up + down) ** 2, pairs * pairs)


def _periodicity(c: np.ndarray, n: np.ndarray) -> np.ndarray:
    width = c.shape[1]
    if width > _LONG:
        return np.array([_periodicity_of(row[:size]) for row, size in zip(c, n)], float)
    total = np.zeros(len(c), np.int64)
    for stride in range(2, width):
        hit = np.zeros(c.shape, bool)
        for lag in range(stride, width, stride):
            hit[:, lag:] |= c[:, lag:] == c[:, :-lag]
        total += hit.sum(axis=1)
    return total.astype(float)


def _periodicity_of(codes: np.ndarray) -> int:
    """The same for one long text.

    Wide strides have few multiples, which are compared one by one. For narrow ones, the text is
    folded to the stride, with a bit for each character seen; a fold to half a stride needs only
    the fold to the whole one.
    """
    n = len(codes)
    symbols, codes = np.unique(codes, return_inverse=True)
    codes = codes.astype(np.min_scalar_type(max(len(symbols) - 1, 0)))
    narrow = n // 8 if len(symbols) <= 8 * 64 else 2  # for so many characters, bits don't pay
    total = 0
    for stride in range(max(narrow, 2), n):
        hit = codes[stride:] == codes[:-stride]
        for lag in range(2 * stride, n, stride):
            hit[lag - stride :] |= codes[lag:] == codes[:-lag]
        total += np.count_nonzero(hit)
    for first in range(0, len(symbols) if narrow > 2 else 0, 64):
        own = (codes >= first) & (codes < first + 64)
        bits = np.where(own, np.uint64(1) << (codes.astype(np.uint64) - np.uint64(first)) % np.uint64(64), np.uint64(0))
        bits = bits.astype(np.min_scalar_type(bits.max()))
        present = np.count_nonzero(own)
        for widest in range((narrow + 1) // 2, narrow):
            rows = np.zeros(-(-n // widest) * widest, bits.dtype)
            rows[:n] = bits
            folded, stride = np.bitwise_or.reduce(rows.reshape(-1, widest), axis=0), widest
            while stride > 1:
                total += present - int(np.bitwise_count(folded).sum())
                if stride % 2:
                    break
                stride //= 2
                folded = folded[:stride] | folded[stride:]
    return total


def _repetitions(c: np.ndarray, n: np.ndarray) -> np.ndarray:
    real = np.arange(c.shape[1]) < n[:, None]
    text = np.nonzero(real)[0]
    if not len(text):
        return np.zeros(len(c))
    order, levels = suffix_ranks(text << 21 | c[real])  # code points have 21 bits, so texts share no value
    repeated = np.maximum(common_length(levels, order[:-1], order[1:]) - 1, 0)
    total = np.zeros(len(c), np.int64)
    np.add.at(total, text[order[1:]], repeated)
    return total.astype(float)


_METHODS = {
    "frequency": _frequency,
    "alternating": _alternating,
    "periodicity": _periodicity,
    "repetitions": _repetitions,
}


def spelling_batch(texts: list, features: Sequence[str] = SPELLING_FEATURES) -> np.ndarray:
    """One row per text and one column per feature; NULL texts give NaN rows."""
    out = np.full((len(texts), len(features)), np.nan)
    lengths = np.array([len(t) if isinstance(t, str) else -1 for t in texts], dtype=np.int64)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] >= 0]
    start = 0
    while start < len(order):
        widths = lengths[order[start:]]
        fits = (widths * np.arange(1, len(widths) + 1) <= _CELLS) & (widths <= 1.25 * widths[0] + 4)
        chunk = order[start : start + max(1, int(fits.sum()))]
        codes = _codes([texts[i] for i in chunk], max(int(lengths[chunk[-1]]), 1))
        for i, name in enumerate(features):
            out[chunk, i] = _METHODS[name](codes, lengths[chunk])
        start += len(chunk)
    return out
