"""Corpus operators against brute-force versions, on small rows made up for these tests."""

import base64
import hashlib
import itertools
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from idsift.llm import archives, decontamination, extraction, jaccard, languages, mixing, neighbours, repeats, sharding, token_counts

DOCS = "doc_id long, text string, lang string, source string, score string"
SYLLABLES = {"en": "the and tion ing of her wh ough".split(), "de": "der und sch ung keit ü ver ich".split()}


def invented(rng, words, lang="en"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, empty, short and long texts."""
    rng = random.Random(1)
    base, passage = invented(rng, 120).split(), invented(rng, 45)
    texts = [None, "", " \n\t", "one", "two words", "...", "12 34", base[0], "É " * 80, invented(rng, 4000), invented(rng, 4000, "de")]
    texts += [" ".join(base)] * 4
    for _ in range(12):
        near = list(base)
        for i in rng.sample(range(120), rng.randint(0, 4)):
            near[i] = "changed"
        texts.append(" ".join(near))
    texts += [f"{invented(rng, 30)} {passage}\n{invented(rng, rng.randint(0, 60), 'de')}" for _ in range(8)]
    texts += [f"{passage} {invented(rng, 3)} {passage}"]
    return [(i, t, "de" if i % 3 else None, [None, "a", "b", "ü"][i % 4], "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_equal_brute_force(docs, no_docs, rows):
    window = 20
    runs = Counter(tuple(w[i : i + window]) for w in (words(r[1]) for r in rows) for i in range(len(w) - window + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs, window).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        own, drop = words(text), set()
        for i in range(len(own) - window + 1):
            if runs[tuple(own[i : i + window])] > 1:
                drop.update(range(i, i + window))
        assert (got[doc_id]["n_words"], got[doc_id]["n_removed"]) == (len(own), len(drop))
        assert got[doc_id]["kept_text"] == " ".join(w for i, w in enumerate(own) if i not in drop)
    assert repeats.remove_repeats(no_docs).count() == 0


def components(ids, linked):
    root = {i: i for i in ids}
    for a in sorted(ids):
        for b in sorted(ids):
            if a < b and linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


@pytest.mark.parametrize("length,percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(docs, no_docs, rows, length, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(own[i : i + length]) for i in range(len(own) - length + 1)}
        sets[doc_id] = runs or ({tuple(own)} if own else set())
    want = components(sets, lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(docs, length, percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}
    cut = jaccard.similar_documents(docs, length, percent, block_shingles=300)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in cut.collect()} == got
    assert jaccard.similar_documents(no_docs).count() == 0


def test_pivot_join_equals_all_pairs():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 40, 60, dtype=np.uint64)
    sets = [np.unique(np.where(rng.random(60) < rng.choice([0.03, 0.1, 0.5]), rng.integers(0, 1 << 40, 60, dtype=np.uint64), base)) for _ in range(60)]
    found = jaccard.metric_components(jaccard._Sets(np.concatenate(sets), np.cumsum([0, *map(len, sets)])), 80)
    same = [set(map(int, s)) for s in sets]
    want = components(range(60), lambda a, b: 100 * len(same[a] & same[b]) >= 80 * len(same[a] | same[b]))
    assert [[found[i] == found[j] for j in range(60)] for i in range(60)] == [[want[i] == want[j] for j in range(60)] for i in range(60)]


def test_repeated_ids_with_different_texts_keep_their_links(spark):
    rng = random.Random(3)
    one, two = invented(rng, 50), invented(rng, 50)
    rows = [(5, one), (5, two), (7, two + " end"), (8, one + " end"), (None, one), (9, "else")]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found) == [(0, 5), (5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]


def test_decontamination_equals_brute_force(spark, docs, no_docs, rows):
    def own_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(1, " ".join(words(rows[9][1])[100:125]).upper()), (2, "One"), (3, "two, WORDS!"), (4, None), (5, "?!"), (6, rows[-1][1]), (10, rows[-1][1])]
    got = {r["doc_id"]: r for r in decontamination.decontaminate(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc_id, text, *_ in rows:
        own, hit, found = own_words(text), set(), set()
        for item, passage in items:
            test = own_words(passage)
            size = min(len(test), 10)
            runs = {tuple(test[i : i + size]) for i in range(len(test) - size + 1)} if test else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in runs:
                    hit.update(range(i + 1, i + size + 1))
                    found.add(str(item))
        row = got[doc_id]
        assert (row["n_words"], row["hits"], row["item_ids"], row["contaminated"]) == (len(own), sorted(hit), sorted(found), bool(hit))
    assert decontamination.decontaminate(no_docs, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert decontamination.decontaminate(docs, spark.createDataFrame([], "item_id long, text string")).filter("contaminated").count() == 0


def test_words_are_cut_out_of_texts(spark):
    df = spark.createDataFrame([("(One two, three! four", [2, 3])], "text string, hits array<int>")
    assert df.select(decontamination.without_words(F.col("text"), F.col("hits"))).first()[0] == "(One four"


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    article = "<h1>Title</h1><p>A <b>bold</b> claim &amp; more\n text<p>No end tag, <a href=x>a link</a>"
    page = f"<html><body><nav><a>Home</a></nav><div class=ad>Buy</div>{{}}<div id='comments'><p>First!</p></div><footer>&copy; us</footer>"
    want = "Title A bold claim & more text No end tag, a link"
    pages = [(1, "u", page.format(f"<article>{article}</article>"), "x"), (2, None, page.format(f"<div><div>{article}</div></div>"), "x"), (3, "u", None, "x"), (4, "u", "", "x")]
    got = extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in got} == {1: (want, len(want)), 2: (want, len(want)), 3: ("", 0), 4: ("", 0)}


@pytest.mark.parametrize("start", ["<body>", "", "<noscript><img src=x><body>"])
def test_main_text_of_pages_that_leave_the_head_open(start):
    head = "<!DOCTYPE html><html><head><meta charset=utf-8><title>Name</title><style>p{}</style>"
    assert extraction.main_text(f"{head}{start}<p>First words.<p>Second words.") == "First words. Second words."
    assert extraction.main_text(f"{head}{start}Only words.") == "Only words."


def test_main_text_keeps_what_holds_or_belongs_to_the_article():
    line = "A long sentence of the article, with some more words in it."
    text = f"<p>{line}</p>" * 4
    around = "<body><nav><a href=x>Home</a></nav>{}<div class=ad>Buy</div><footer>End</footer>"
    for page in (
        f"<form>{text}</form>",
        f"<form><article>{text}</article><select><option>One</select></form>",
        f"<div class=with-sidebar>{text}</div>",
        f"<div class=with-sidebar><main>{text}</main><div class=sidebar>More</div></div>",
        f"<div>{text[: len(text) // 2]}<p class=notice>{line}</p><p>{line}</p></div>",
        f"<article>{text}</article><div id=comments>{text * 5}</div>",
    ):
        assert extraction.main_text(around.format(page)) == " ".join([line] * 4)
    parts = f"<article>{text}<section id=search-methods><h2 id=related-work>Related work</h2><p>Short.</section></article>"
    assert extraction.main_text(around.format(parts)) == " ".join([line] * 4) + " Related work Short."


def test_main_text_without_boxes_but_with_formulas():
    line = "A long sentence of the article, with some more words in it."
    box = "<div class=newsletter>Get the best of our stories in your inbox every single week.</div>"
    ad = "<section class='ad-slot'><p>Buy the finest shoes that money can buy, in all colours and sizes.</p></section>"
    formula = "<p>So <math><mrow><msup><mi>x</mi><mn>2</mn></msup><mo>=</mo><mn>4</mn></mrow><annotation>x^2</annotation></math> holds here.</p>"
    page = f"<body><nav><a href=x>Home</a></nav><div id=story><p>{line}</p>{box}<p>{line}</p>{formula}{ad}<p>{line}</p></div><footer>End</footer>"
    assert extraction.main_text(page) == f"{line} {line} So x2=4 holds here. {line}"


def test_benchmark_passages_in_a_text_of_a_million_words(spark):
    rng = random.Random(9)
    passage, short = [f"test{i}" for i in range(25)], ["only", "four", "words", "here"]
    text = [f"w{rng.randrange(9999)}" for _ in range(1_000_000)]
    text[500_000:500_025], text[700_001:700_005] = passage, short
    docs = spark.createDataFrame([(1, " ".join(text)), (2, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(short)), (3, "not there")], "item_id long, text string")
    start = time.time()
    got = {r["doc_id"]: r for r in decontamination.decontaminate(docs, items).collect()}
    assert time.time() - start < 60
    assert (got[1]["n_words"], got[1]["n_hit"], got[1]["item_ids"]) == (1_000_000, 29, ["1", "2"])
    assert not got[2]["contaminated"]


def test_archives_round_trip(spark, out_dir):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "x\r\n\r\n" * 700, 6: "<p>é</p>", 7: "y" * 1000}
    pages = spark.createDataFrame([(i, None if i == 1 else "http://a b\n", h) for i, h in html.items()], "page_id long, url string, html string")
    segments = archives.write_archives(archives.page_chunks(pages, chunk_bytes=1000), out_dir)
    chunks = archives.read_archives(segments, out_dir, chunk_bytes=1000).collect()
    payloads, same = defaultdict(bytes), defaultdict(list)
    for c in sorted(chunks, key=lambda c: (c["record_id"], c["chunk"])):
        payloads[c["record_id"]] += c["data"]
    for i, h in html.items():
        same[h or ""].append(i)
    last = {c["record_id"]: c for c in chunks if c["is_last"]}
    for h, ids in same.items():
        for i in ids:
            c, data = last[f"urn:page:{i}"], h.encode()
            assert (c["bytes_so_far"], c["digest_so_far"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert c["refers_to"] == (None if i == max(ids) else f"urn:page:{max(ids)}")
            assert payloads[f"urn:page:{i}"] == (data if i == max(ids) else b"")
    assert archives.archive_pages(pages.limit(0)).count() == 0


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    made = [list(map(float, centres[i % 6] + rng.normal(size=16) * rng.choice([0.02, 0.2, 1]))) for i in range(600)]
    made[1] = made[7]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows = [(i, v, i % 2) for i, v in enumerate(made)] + [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, made[0], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in neighbours.near_duplicate_vectors(df, shard_vectors=160).collect()}
    x = np.array(made) / np.linalg.norm(made, axis=1, keepdims=True)
    close = (x @ x.T >= 0.93) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2) & ~np.eye(600, dtype=bool)
    found = np.array([got[i]["n_links"] for i in range(600)])
    assert len(got) == len(rows) and (found <= close.sum(1)).all() and found.sum() >= 0.9 * close.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in got if i >= 600)
    assert neighbours.near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.004, 0.09])
def test_links_counted_in_searched_graphs_equal_brute_force(spark, spread):
    """One shard of 2,000 vectors, made up: a few near pairs, or clusters that reach across the limit."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2000, 24))
    if spread > 0.01:
        x = x[rng.integers(0, 40, 2000)] + rng.normal(size=x.shape) * spread * 3
    else:
        x[1000:1100] = x[:100] + rng.normal(size=(100, 24)) * spread
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = ((unit @ unit.T >= 0.93) & ~np.eye(2000, dtype=bool)).sum(1)
    for size in (8192, 700):
        got = {r["vec_id"]: r["n_links"] for r in neighbours.near_duplicate_vectors(df, shard_vectors=size).collect()}
        found = np.array([got[i] for i in range(2000)])
        assert true.sum() > 0 and (found <= true).all() and found.sum() >= 0.98 * true.sum()


def test_shards_are_even_and_keep_groups_together(spark, docs, no_docs):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 300, F.col("id") % 60).when(F.col("id") < 480, 999).alias("link"))
    got = sharding.assign_shards(rows.union(rows.limit(3)), shards=7).collect()
    sizes, slots, groups = Counter(r["shard"] for r in got), defaultdict(set), defaultdict(set)
    for r in got:
        slots[r["shard"]].add(r["slot"])
        groups[r["link"]].add(r["shard"])
    assert len(got) == 503 and len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(slots[s] == set(range(n)) for s, n in sizes.items())
    assert sum(len(groups[g]) == 1 for g in range(60)) >= 50
    assert sharding.assign_shards(no_docs.select("doc_id", F.col("text").alias("link"))).count() == 0


def test_source_mix_meets_targets(spark, no_docs):
    rows = [(i, [None, "a", "b", "ü"][min(i % 12, 3)], 20 + i % 9, None if i % 5 else 2.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    got = mixing.mix_sources(df).collect()
    sizes, targets, taken = Counter(), {}, Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    shares, free = {"a": 5, "b": 2, "ü": 1, None: 5}, set(sizes)
    want, rest = {}, sum(sizes.values())
    while True:
        level = rest / sum(shares[s] for s in free)
        full = {s for s in free if level * shares[s] > 3 * sizes[s]}
        if not full:
            break
        want |= {s: 3 * sizes[s] for s in full}
        rest, free = rest - sum(3 * sizes[s] for s in full), free - full
    want |= {s: level * shares[s] for s in free}
    for s in sizes:
        assert targets[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 28
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(df.repartition(5)).collect()), key=str)
    assert mixing.mix_sources(no_docs.selectExpr("doc_id", "source", "doc_id as size", "1.0 as weight")).count() == 0


def test_good_documents_are_drawn_more_often(spark):
    rows = [(i, "ab"[i >= 3000], 10, 4.0 if i % 2 else 1.0) for i in range(12_000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    got = mixing.mix_sources(df, weights=(1, 1)).join(df.select("doc_id", "weight"), "doc_id")
    left = got.filter("source = 'b'").groupBy("weight").agg(F.avg(F.col("copies") % 2).alias("share")).collect()
    share = {r["weight"]: r["share"] for r in left}
    # A draw in the order of exponential keys leaves out documents of weight 4 with the fourth power of the others' chance.
    assert 0.6 < (share[1.0] + share[4.0]) / 2 < 0.72 and abs((1 - share[1.0]) ** 4 - (1 - share[4.0])) < 0.04


def test_languages_of_held_out_texts_and_spans(spark, docs, no_docs):
    rng = random.Random(4)
    made = [(i, invented(rng, 40, "de" if i % 2 else "en"), "de" if i % 2 else "en") for i in range(400)]
    df = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = languages.learn_languages(df.filter("doc_id < 300"))
    tested = languages.label_languages(df.filter("doc_id >= 300"), model).join(df, "doc_id")
    assert tested.filter("lang = lang_pred and score > 0.5").count() >= 98
    both = spark.createDataFrame([(1, invented(rng, 50) + " " + invented(rng, 30, "de"))], "doc_id long, text string")
    row = languages.label_languages(both, model).first()
    assert row["lang_pred"] == "en" and [s["lang"] for s in row["spans"]] == ["en", "de"] and abs(row["spans"][1]["first_word"] - 50) <= 3
    blank = {r["doc_id"] for r in languages.label_languages(docs, model).filter("lang_pred = 'und' and score = 0").collect()}
    assert blank == {0, 1, 2, 5, 6}
    assert languages.label_languages(no_docs, languages.learn_languages(no_docs)).count() == 0


def test_texts_without_letters_and_letters_of_all_scripts(spark):
    rng = random.Random(6)
    tifinagh = "\u2d30\u2d31 \u2d33\u2d37\u2d39"
    known = spark.createDataFrame([(1, invented(rng, 20), "en"), (2, "12 34", "de")], "doc_id long, text string, lang string").coalesce(1)
    assert languages.learn_languages(known).languages == ["en"]
    model = languages.learn_languages(known.union(spark.createDataFrame([(3, tifinagh, "ber")], known.schema)))
    texts = {1: tifinagh, 2: "\u00b2 \u20ac \u2014 \u3002 \U0001f600", 3: "\u00aa", 4: "\u2c80\u2c81", 5: "\u0301 1", 6: "\U00010330!"}
    rows = languages.label_languages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), model).collect()
    got = {r["doc_id"]: r["lang_pred"] for r in rows}
    assert got[1] == "ber" and [i for i in texts if got[i] == "und"] == [2, 5]


def test_best_languages_equal_a_search_through_all():
    rng = np.random.default_rng(7)
    lengths = [0, 1, 5, 3, 6]
    scores, bounds = rng.normal(size=(15, 3)).astype(np.float32), np.cumsum([0, *lengths])
    found = languages.viterbi(scores, bounds, 1.5)
    for first, last in zip(bounds, bounds[1:]):
        own = scores[first:last]
        worth = {
            way: sum(own[i, state] for i, state in enumerate(way)) - 1.5 * sum(a != b for a, b in zip(way, way[1:]))
            for way in itertools.product(range(3), repeat=len(own))
        }
        assert worth[tuple(found[first:last].tolist())] == pytest.approx(max(worth.values()), abs=1e-5)


def test_many_languages_stay_apart():
    scores = np.full((3, 600), -5.0, np.float32)
    scores[:, 500] = 0
    assert languages.viterbi(scores, np.array([0, 3]), 1.0).tolist() == [500] * 3


def test_rare_languages_are_learned_from_large_tables(spark):
    rng = random.Random(5)
    made = [(i, invented(rng, 30, "en" if i % 100 else "de"), "en" if i % 100 else "de") for i in range(4000)]
    df = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = languages.learn_languages(df, sample_docs=60)
    assert model.languages == ["de", "en"]
    assert languages.label_languages(df, model).join(df, "doc_id").filter("lang = 'de' and lang_pred = 'de'").count() >= 39
    assert languages._equal_part([40, 3960], 60) == 30 and languages._equal_part([10, 3960, 500], 60) == 25
    assert languages._equal_part([5, 9], 60) >= 9


def test_context_limits_equal_sums(spark):
    lengths = [0, 0, 3, 3, 5, 2000, 5000, None]
    got = token_counts.context_limits(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    known = [n or 0 for n in lengths]
    assert {r["context_limit"] for r in got} == set(known)
    for r in got:
        limit = r["context_limit"]
        within = sum(n <= limit for n in known)
        assert (r["docs_within"], r["docs_cut"], r["share_within"]) == (within, len(known) - within, within / len(known))
        assert (r["tokens_kept"], r["tokens_total"]) == (sum(min(n, limit) for n in known), sum(known))


def test_token_lengths_count_byte_pairs(spark, docs, rows):
    ranks = {bytes([i]): i for i in range(256)} | {b"th": 256, b"the": 257}
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_lengths(docs, ranks).collect()}
    assert got == {i: len((t or "").replace("the", "1").replace("th", "1").encode()) for i, t, *_ in rows}


def test_token_lengths_of_long_white_space(spark):
    ranks = {bytes([i]): i for i in range(256)} | {b"  ": 256, b" a": 257}
    n = 1_200_000
    texts = [" " * n, "a" + " " * (n + 1) + "a", "a" + " " * n + "\na" + "\n" * n]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_lengths(docs, ranks).collect()}
    assert got == {0: n // 2, 1: 1 + n // 2 + 1, 2: 1 + n // 2 + 2 + n}


def test_cut_white_space_counts_as_in_whole_texts():
    ranks = {bytes([i]): i for i in range(256)} | {b"  ": 256, b" a": 257, b"\n\n": 258}
    whole, spaces = (token_counts.tiktoken.Encoding("x", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (token_counts.PIECES, r"\s+"))
    for run in (" ", "\n", "\u3000", "\x85 ", " \n"):
        for text in (f"a{run * 100_001}a", f"{run * 100_001}!", f"a {run * 100_000}", f"a{run * 100_000}\x1fa{run * 100_003}1"):
            assert token_counts.count_tokens(text, whole, spaces) == len(whole.encode_ordinary(text))


def test_rows_without_an_id_are_archived_and_searched(spark):
    pages = spark.createDataFrame([(None, "u", "<p>own"), (None, "u", "<p>same"), (3, "u", "<p>same")], "page_id long, url string, html string")
    got = archives.archive_pages(pages).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"]) for r in got) == [(0, 6, "response"), (0, 7, "response"), (3, 7, "response")]
    docs = spark.createDataFrame([(None, "a leaked passage"), (1, "clean")], "doc_id long, text string")
    found = decontamination.decontaminate(docs, spark.createDataFrame([(7, "leaked passage")], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["contaminated"], *r["item_ids"]) for r in found} == {(None, True, "7"), (1, False)}
