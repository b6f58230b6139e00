"""Hash the words and word runs of Arrow text columns with NumPy, many texts at a time.

A run's hash is a difference of running sums of ``value * BASE ** position``, scaled back to
position 0. So it doesn't depend on where the run stands, and a pass over the bytes is enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes or words that are worked on together.
SLICE = 1 << 21
#: An odd number and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64, made as far as they are needed."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = pow(self.base, len(self.values), 1 << 64)
            self.values = np.concatenate([self.values, self.values * np.uint64(step)])
        return self.values[:n]


_up, _down = _Powers(BASE), _Powers(INVERSE)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _run_sums(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of ``values[first:last]`` for each pair of bounds."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _up.upto(len(values)), out=sums[1:])
    return mix((sums[last] - sums[first]) * _down.upto(len(values) + 1)[first])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of each text; null has no bytes."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, bounds, data = texts.buffers()
    at = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of anything but ASCII white space) and the bounds of each text.

    ``lower`` takes A-Z as a-z.
    """
    data, at = text_bytes(texts)
    if len(at) < 2 or at[0] == at[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    hashes, firsts = [], []
    begin, end = int(at[0]), int(at[-1])
    while begin < end:
        stop = min(begin + SLICE, end)
        while stop < end and not _SPACE[data[stop]]:  # a slice ends with a word
            ahead = np.flatnonzero(_SPACE[data[stop : stop + SLICE]])
            stop = stop + int(ahead[0]) if len(ahead) else min(stop + SLICE, end)
        part = data[begin:stop]
        inside = ~_SPACE[part]
        cuts = at[np.searchsorted(at, begin) : np.searchsorted(at, stop)] - begin
        fresh = np.ones(len(part) + 1, bool)  # no word goes on from the byte before
        fresh[1:-1] = ~inside[:-1]
        fresh[cuts] = True
        first = np.flatnonzero(inside & fresh[:-1])
        closed = fresh[1:].copy()
        closed[:-1] |= ~inside[1:]
        last = np.flatnonzero(inside & closed) + 1
        hashes.append(_run_sums(_BYTE_VALUES[_LOWER[part] if lower else part], first, last))
        firsts.append(first + begin)
        begin = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), at)


def run_hashes(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``length`` words that lies within one text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    first = np.flatnonzero(np.arange(len(words)) + length <= ends)
    return _run_sums(words, first, first + length), first


def packs(batch: pa.RecordBatch, size: int, lower: bool = False):
    """Cut a batch into packs of whole texts of about ``size`` words: rows, words and bounds."""
    words, bounds = word_hashes(batch.column("text"), lower)
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        end = min(end, batch.num_rows)
        yield slice(row, end), words[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end
