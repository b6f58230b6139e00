"""Label the language of texts, word by word, with models learned from labelled documents.

Every word gets a score per language from trigrams of its UTF-8 bytes: three letters of Latin
script, or one and a half of Cyrillic. The script of a word narrows the languages that can be meant. A Viterbi pass with a penalty for switching then finds the most
likely sequence of languages, so that texts in several languages fall into spans.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from idsift.llm.hashing import _LOWER, text_bytes
from idsift.llm.tables import uniform
from idsift.session import saved

#: Labelled documents that a model is fitted on, at most about so many over all languages.
SAMPLE_DOCS = 20_000
FEATURES = 1 << 16
UNKNOWN = "und"
LABELS = (
    StructType()
    .add("lang_pred", StringType())
    .add("score", DoubleType())
    .add("spans", ArrayType(StructType().add("lang", StringType()).add("first_word", LongType()).add("words", LongType())))
)
#: Log-likelihood that a change of language costs, and what a word in a foreign script costs.
SWITCH, FOREIGN = 12.0, 40.0
#: First code point of a range and its script; a range ends where the next begins.
SCRIPT_RANGES = [
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0800, "other"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0F00, "other"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x2E80, "han"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
    (0x20000, "han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_STARTS = np.array([first for first, _ in SCRIPT_RANGES])
_NUMBERS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])


@dataclass
class LanguageModel:
    """Log-likelihoods of byte trigrams, and the scripts in which each language is written."""

    languages: list[str]
    weights: np.ndarray  # features x languages
    foreign: np.ndarray  # scripts x languages


@cache
def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """Which code points are letters, and which belong to words: letters and the marks on them."""
    kinds = [unicodedata.category(chr(point))[0] for point in range(sys.maxunicode + 1)]
    letters = np.array([kind == "L" for kind in kinds])
    return letters, letters | np.array([kind == "M" for kind in kinds])


def _code_points(data: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """The code points whose first bytes lie at ``lead``."""
    one, two, three, four = (data[np.minimum(lead + i, len(data) - 1)].astype(np.int64) for i in range(4))
    point = np.where(one < 0x80, one, (one & 31) << 6 | two & 63)
    point = np.where(one >= 0xE0, (one & 15) << 12 | (two & 63) << 6 | three & 63, point)
    return np.where(one >= 0xF0, (one & 7) << 18 | (two & 63) << 12 | (three & 63) << 6 | four & 63, point)


def _with_letters(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Which of the texts cut at ``cuts`` hold a letter."""
    low = _LOWER[data]
    letter = (low >= 97) & (low <= 122)
    lead = np.flatnonzero(data >= 0xC0)
    letter[lead] = _kinds()[0][_code_points(data, lead)]
    return np.diff(np.append(0, np.cumsum(letter))[cuts]) > 0


def _words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trigram numbers of the bytes of words, the first byte of each word, scripts and word bounds."""
    low = _LOWER[data]
    letter = (data >= 0x80) | ((low >= 97) & (low <= 122))
    lead = np.flatnonzero(data >= 0xC0)
    other = lead[~_kinds()[1][_code_points(data, lead)]]
    for i, least in enumerate((0, 0, 0xE0, 0xF0)):  # characters have two to four bytes
        letter[other[data[other] >= least] + i] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[cuts] = True
    before = np.concatenate([[0], np.where(letter[:-1], low[:-1], 0)]).astype(np.uint32)
    after = np.concatenate([np.where(letter[1:], low[1:], 0), [0]]).astype(np.uint32)
    before[edge[:-1]] = 0
    after[edge[1:]] = 0
    at = np.flatnonzero(letter)
    grams = ((before[at] * 65_599 + low[at]) * 65_599 + after[at]) * np.uint32(2_654_435_761) >> np.uint32(16)
    first = np.flatnonzero(before[at] == 0)
    # The script of a word is that of its first letter.
    lead = at[first]
    point = _code_points(data, lead)
    scripts = _NUMBERS[np.searchsorted(_STARTS, point, "right") - 1]
    return grams, first, scripts, np.searchsorted(lead, cuts)


def _slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, at = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = min(len(texts), max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1))
        yield row, end, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def _equal_part(sizes: list[int], total: int) -> float:
    """The largest number that groups of these sizes can each give, as far as they have it, for ``total`` in all."""
    part = 0.0
    for i, size in enumerate(sorted(sizes)):
        part = total / (len(sizes) - i)
        if size > part:
            return part
        total -= size
    return max(part, max(sizes, default=0))


def learn_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, seed: int = 3) -> LanguageModel:
    """Fit a model on about ``sample_docs`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows without a text or language don't count. Every language gives up to the same number of
    documents, so rare ones are learned from tables of any size; what they leave of ``sample_docs``
    goes to the others. The sample is drawn by a hash of ``doc_id``.
    """
    known = labelled.filter("text is not null and lang is not null")
    sizes = saved(known.groupBy("lang").agg(F.count(F.lit(1)).alias("_docs")), "language-sizes")
    most = _equal_part([r["_docs"] for r in sizes.select("_docs").collect()], sample_docs)  # one row per language
    some = known.join(F.broadcast(sizes), "lang").filter(uniform(seed, F.col("doc_id")) * F.col("_docs") <= most).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist())
            for lang in np.unique(langs):
                own = grams.setdefault(str(lang), np.zeros(FEATURES + len(SCRIPTS), np.int64))
                for _, _, data, cuts in _slices(batch.column("text").filter(pa.array(langs == lang))):
                    numbers, _, scripts, _ = _words(data, cuts)
                    own[:FEATURES] += np.bincount(numbers, minlength=FEATURES)
                    own[FEATURES:] += np.bincount(scripts, minlength=len(SCRIPTS))
        for lang, counts in grams.items():
            at = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(counts[at], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "feature", "n"])

    totals = some.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    rows = saved(totals, "language-counts").toPandas()  # at most one row per language and feature
    languages = sorted(rows["lang"].unique())
    table = np.zeros((FEATURES + len(SCRIPTS), len(languages)))
    table[rows["feature"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    grams, scripts = table[:FEATURES] + 0.5, table[FEATURES:]
    used = scripts / np.maximum(scripts.sum(0), 1) >= 0.01
    used |= ~used.any(1, keepdims=True)  # a script that no language uses rules none out
    return LanguageModel(languages, np.log(grams / grams.sum(0)).astype(np.float32), np.where(used, 0, -FOREIGN).astype(np.float32))


def viterbi(scores: np.ndarray, bounds: np.ndarray, switch: float) -> np.ndarray:
    """Best state per word for many texts at once; ``scores`` is words x states."""
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    starts, size = bounds[:-1][order], size[order]
    active = len(size) - np.searchsorted(size[::-1], np.arange(1, (size[0] if len(size) else 0) + 1))
    change, best = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int32)
    total = np.zeros((len(size), scores.shape[1]), np.float32)
    for step, n in enumerate(active):
        at, own = starts[:n] + step, total[:n]
        top = own.argmax(1)
        other = own[np.arange(n), top] - np.float32(switch)
        best[at] = top  # the state before this word, if it is a change
        change[at] = other[:, None] > own
        total[:n] = np.maximum(own, other[:, None]) + scores[at]
    state, now = np.zeros(len(scores), np.int32), total.argmax(1).astype(np.int32)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at, own = starts[:n] + step, now[:n]
        state[at] = own
        now[:n] = np.where(change[at, own], best[at], own)
    return state


def label_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH, carry: str = "doc_id") -> DataFrame:
    """Predict the main language of every row of ``docs`` and its spans.

    Reads ``text`` and hands on the column ``carry``, which may be a struct of the whole row.
    Returns ``carry``, ``lang_pred``, ``score`` (the share of words in that language) and
    ``spans``: language, first word and number of words, counting words with letters from 0.
    A null text, or one without letters, is ``und`` with score 0 and no spans. Rows stand alone,
    so repeated rows stay repeated. With a model that knows no language, everything is ``und``.
    """
    schema = StructType([docs.schema[carry], *LABELS.fields])
    names = np.array([*model.languages, UNKNOWN])
    known = len(model.languages)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for row, end, data, cuts in _slices(texts):
                grams, first, scripts, bounds = _words(data, cuts)
                scores = np.zeros((len(first), max(known, 1)), np.float32)
                for i in range(known if len(first) else 0):
                    scores[:, i] = np.add.reduceat(model.weights[:, i][grams], first) + model.foreign[scripts, i]
                state = viterbi(scores, bounds, switch)
                text = np.repeat(np.arange(end - row), np.diff(bounds))
                votes = np.bincount(text * max(known, 1) + state, minlength=(end - row) * max(known, 1)).reshape(end - row, -1)
                blank = ~_with_letters(data, cuts)
                pred = np.where(blank | (known == 0), known, votes.argmax(1))
                share = np.where(pred == known, 0.0, votes.max(1) / np.maximum(votes.sum(1), 1))
                opens = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(state.astype(int), prepend=-1) != 0))
                length = np.diff(np.append(opens, len(text)))
                told = pred[text[opens]] != known
                opens, length = opens[told], length[told]
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[state[opens]], pa.string()), pa.array(opens - bounds[text[opens]], pa.int64()), pa.array(length, pa.int64())],
                    ["lang", "first_word", "words"],
                )
                offsets = np.searchsorted(text[opens], np.arange(end - row + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(carry)[row:end], pa.array(names[pred], pa.string()), pa.array(share), pa.ListArray.from_arrays(offsets, spans)],
                    names=[carry, "lang_pred", "score", "spans"],
                )

    return docs.select(carry, "text").mapInArrow(label, schema)
