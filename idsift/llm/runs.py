"""Find stretches of text that repeat one short passage over and over, and cut them down to one.

A suffix array with common-prefix lengths is built over the words of many texts at once. Two
neighbours ``i`` and ``i + d`` whose common prefix is exactly ``d`` words long are a square: the
same ``d`` words twice in a row, where a third time fails. For every interval of suffixes with
``d`` words in common, the suffixes of its smaller part look up both neighbours by their rank.
Each square is then rotated to the left as far as the words agree, which gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from idsift.functions.suffixes import common_length, suffix_ranks
from idsift.llm.hashing import packs

#: Words that are worked on together, and suffixes that look up their neighbours together.
PACK_WORDS, LOOKUPS = 1 << 18, 1 << 21
#: A run has at least so many words and repeats its period at least so often.
LEAST_WORDS, LEAST_TIMES = 6, 4


def _stretch(values: np.ndarray, at: np.ndarray, strict: bool) -> np.ndarray:
    """How many values right after each place in ``at`` are as large as its own, or larger if ``strict``."""
    least, cur, own = [np.append(values, -1)], at + 1, values[at] + (1 if strict else 0)
    active, top = np.arange(len(at)), np.zeros(len(at), np.int64)
    k = 0
    while len(active):  # in growing steps past the end of the stretch, then back in shrinking ones
        if k:
            last = least[-1]
            least.append(np.minimum(last, np.append(last[1 << (k - 1) :], np.full(min(1 << (k - 1), len(last)), -1))))
        inside = least[k][np.minimum(cur[active], len(values))] >= own[active]
        top[active] = k
        active = active[inside]
        cur[active] += 1 << k
        k += 1
    for k in range(len(least) - 2, -1, -1):
        some = np.flatnonzero(top > k)
        some = some[least[k][np.minimum(cur[some], len(values))] >= own[some]]
        cur[some] += 1 << k
    return cur - at - 1


def find_runs(words: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of every run within the texts cut at ``bounds``.

    ``words`` holds a number for each word. Runs are ordered by first word, then period.
    """
    n = len(words)
    none = np.zeros(0, np.int64)
    if n < least_words:
        return none, none, none
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    distinct, word = np.unique(words, return_inverse=True)
    order, levels = suffix_ranks(text * len(distinct) + word)  # no two texts share a value
    common = np.append(0, common_length(levels, order[:-1], order[1:]))
    # A place in the order splits an interval: its own depth is the smallest inside, the leftmost of equal ones.
    depth_limit = np.diff(bounds)[text[order]] // least_times
    splits = np.flatnonzero((common > 0) & (common <= depth_limit))
    right = 1 + _stretch(common, splits, strict=False)
    left = 1 + _stretch(common[::-1], n - 1 - splits, strict=True)
    size, by_left = np.minimum(left, right), left <= right
    first = np.where(by_left, splits - left, splits)
    other = np.where(by_left, splits, splits - left)
    rank = levels[-1]
    squares, periods = [none], [none]
    ends = np.cumsum(size)
    start = 0
    while start < len(splits):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + LOOKUPS, "right")))
        part = slice(start, stop)
        owner = np.repeat(np.arange(start, stop), size[part])
        inside = np.arange(len(owner)) - np.repeat(ends[part] - size[part] - (ends[start] - size[start]), size[part])
        at, depth = order[first[owner] + inside], common[splits[owner]]
        low, high = other[owner], other[owner] + np.where(by_left, right, left)[owner]
        for here, there in ((at, at + depth), (at - depth, at - depth)):
            found = rank[np.clip(there, 0, n)]
            hit = (found >= low) & (found < high) & (there >= 0)
            squares.append(here[hit])
            periods.append(depth[hit])
        start = stop
    at, period = np.concatenate(squares), np.concatenate(periods)
    begin, end = at - common_length(levels, at, at + period, back=True), at + 2 * period
    long = end - begin >= np.maximum(least_words, least_times * period)
    begin, end, period = begin[long], end[long], period[long]
    by = np.lexsort((period, end, begin))
    begin, end, period = begin[by], end[by], period[by]
    new = (np.diff(begin, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)  # a multiple of the period gives the same run
    begin, end, period = begin[new], end[new], period[new]
    by = np.lexsort((period, begin))
    return begin[by], (end - begin)[by], period[by]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and keep only the first period of each.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A run is a stretch of words
    in which every word equals the one a period before it. It holds at least four periods and six
    words, and no neighbouring word carries it on. Returns for every row ``doc_id``, ``n_words``,
    ``runs`` (``start`` from 0, ``length`` and smallest ``period``, in words, by start, then
    period) and ``kept_text``: the words left, joined by one space. A word goes if any run holds it
    after that run's first period. Words are runs of anything but ASCII white space, compared
    unchanged. A null or blank text has no words. Rows stand alone, so repeated ones stay
    repeated. A text is worked on whole, so memory grows with the longest one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, kept_text string"

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, bounds in packs(batch, PACK_WORDS):
                start, length, period = find_runs(words, bounds)
                owner = np.searchsorted(bounds, start, "right") - 1
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, start + period, 1)
                np.add.at(gone, start + length, -1)
                gone = np.cumsum(gone) > 0
                kept = []
                for i, text in enumerate(batch.column("text")[rows]):
                    own = text.as_buffer().to_pybytes().split() if text.is_valid else []
                    drop = gone[bounds[i] : bounds[i + 1]]
                    kept.append(b" ".join([own[j] for j in np.flatnonzero(~drop)] if drop.any() else own))
                runs = pa.StructArray.from_arrays([pa.array(start - bounds[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                offsets = np.searchsorted(owner, np.arange(len(bounds))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(np.diff(bounds)), pa.ListArray.from_arrays(offsets, runs), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "kept_text"],
                )

    return docs.select("doc_id", "text").mapInArrow(collapse, schema)
