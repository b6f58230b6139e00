"""The URL filter on held-out URLs. All URLs are made up for these tests."""

import pytest

from idsift.llm import url_filter

LURES = "jackpot lottery roulette bingo baccarat".split()
PLAIN = "library museum garden weather railway".split()


@pytest.fixture(scope="module")
def learned(spark):
    shapes = ["https://{}.test/", "http://www.{}.test/a/12.html", "https://my{}.test?x=1", "https://{}-now.test/b#top"]
    rows = [(s.format(w), w in LURES) for w in LURES + PLAIN for s in shapes] + [(None, True), ("https://x.test", None)]
    return url_filter.learn_url_filter(spark.createDataFrame(rows, "url string, blocked boolean"))


def test_hosts_and_paths(spark):
    urls = {
        None: ("", ""),
        "": ("", ""),
        "no-scheme.test/a": ("", ""),
        "HTTP://WWW.É.Test:80/A/b?c=://d/e#f": ("www.É.test:80", "/A/b"),
        "x\n://\nhost": ("\nhost", ""),
        "s://h#/a?b": ("h", ""),
        "s://h//a://b#c": ("h", "//a://b"),
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = df.select("url", url_filter.host_of(df["url"]), url_filter.path_of(df["url"])).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == urls


def test_rules_come_before_the_filter(spark, learned):
    rules = [("test", "/", "allow"), ("b.test", "/x", "block"), ("b.test", "/xy", "allow"), ("b.test", "/xy", "block"), ("c.test", None, "block"), (None, "/", "block")]
    cases = {
        "http://grand-jackpot.example": (None, "block"),
        "http://old-museum.example/en/7": (None, "allow"),
        "http://a.test/jackpot": ("test/", "allow"),
        "http://a.test": (None, "allow"),
        "http://b.test/x1": ("b.test/x", "block"),
        "http://a.b.test/xyz": ("b.test/xy", "block"),
        "http://ab.test/x1": ("test/", "allow"),
        "http://c.test": ("c.test", "block"),
        "http://c.test/": ("c.test", "block"),
        "nothing": (None, "allow"),
        None: (None, "allow"),
        "http://" + "a." * 200_000 + "b.test/x": ("b.test/x", "block"),
        "http://library.example/" + "p" * 1_000_000: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)] + [(0, next(iter(cases)), "")], "page_id long, url string, host string")
    made = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_filter.judge_urls(pages, made, learned).collect()
    assert len(got) == len(cases) + 1
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(pages, made.limit(0), learned).filter("verdict = 'block'").count() == 2
    assert url_filter.judge_urls(pages.limit(0), made, learned).count() == 0


def test_held_out_urls(spark, learned):
    shapes = ["https://the-{}.example/en/5", "http://m.{}world.example/2024/story.html?ref=x"]
    rows = [(shape.format(word), "", word in LURES) for word in LURES + PLAIN for shape in shapes]
    urls = spark.createDataFrame(rows, "url string, path string, blocked boolean")
    judged = learned.blocks(urls.withColumn("host", url_filter.host_of(urls["url"])), "found")
    assert judged.filter("found = blocked").count() >= 18


def test_labels_of_one_kind_teach_nothing(spark):
    with pytest.raises(ValueError):
        url_filter.learn_url_filter(spark.createDataFrame([("http://a.test", True)], "url string, blocked boolean"))
