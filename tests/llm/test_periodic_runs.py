"""Periodic runs against a plain search, on small texts made up for these tests."""

import random

import numpy as np

from idsift.llm import runs


def plain_runs(words):
    """Every stretch with the smallest period that fits it, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 5)):
            size, kinds = rng.randint(0, 60), rng.choice([1, 2, 3, 8])
            words = [rng.randrange(kinds) for _ in range(size)]
            if size > 10 and rng.random() < 0.6:
                at = rng.randrange(size)
                period = rng.randint(1, max(1, (size - at) // 3))
                words = [words[i if i < at else at + (i - at) % period] for i in range(size)]
            texts.append(words)
        bounds = np.cumsum([0, *map(len, texts)])
        found = runs.find_runs(np.array(sum(texts, []), np.uint64), bounds)
        want = [(int(first) + start, length, period) for first, own in zip(bounds, texts) for start, length, period in plain_runs(own)]
        assert list(zip(*(column.tolist() for column in found))) == sorted(want, key=lambda run: (run[0], run[2]))


def test_long_texts_of_one_word_or_nested_periods():
    same = runs.find_runs(np.ones(300_000, np.uint64), np.array([0, 100_000, 300_000]))
    assert [list(column) for column in same] == [[0, 100_000], [100_000, 200_000], [1, 1]]
    nested = np.array(([1] * 6 + [2]) * 5, np.uint64)
    found = list(zip(*(column.tolist() for column in runs.find_runs(nested, np.array([0, 35])))))
    assert found == [(0, 6, 1), (0, 35, 7), *((7 * i, 6, 1) for i in range(1, 5))]


def test_collapsed_texts(spark):
    texts = [None, "", " \n", "one two", "a a a a a a", "so it went on\tand on and\non and on and on", "A a A a A a A a end", "É é " * 4, "x " * 300_000 + "y"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(4, texts[4], "clash"), (None, texts[3], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    got = sorted(((r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["kept_text"]) for r in runs.collapse_runs(docs).collect()), key=str)
    want = [
        (None, 2, [], "one two"),
        (0, 0, [], ""),
        (1, 0, [], ""),
        (2, 0, [], ""),
        (3, 2, [], "one two"),
        *[(4, 6, [(0, 6, 1)], "a")] * 2,
        (5, 12, [(3, 9, 2)], "so it went on and"),
        (6, 9, [(0, 8, 2)], "A a end"),
        (7, 8, [(0, 8, 2)], "É é"),
        (8, 300_001, [(0, 300_000, 1)], "x y"),
    ]
    assert got == sorted(want, key=str)
    assert runs.collapse_runs(docs.limit(0)).count() == 0
