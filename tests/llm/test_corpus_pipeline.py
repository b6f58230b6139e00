"""The corpus pipeline on small tables made up for these tests."""

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, out_dir):
    rng = random.Random(7)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n))

    clean = [(i, text(60), "en", f"s{i % 3}", "x") for i in range(60)]
    passage = text(14)
    bad = [(100, clean[0][1], "en", "s1", "x"), (101, f"{text(30)} {passage} {text(9)}", "en", "s1", "x"), (102, None, None, None, None), (103, "?!", "en", "s2", "x")]
    schema = "doc_id long, text string, lang string, source string, shard string"
    tables = {
        "documents": spark.createDataFrame(clean + bad, schema),
        "benchmark": spark.createDataFrame([(1, passage)], "item_id long, text string"),
        "labels": spark.createDataFrame([(1, 1)], "doc_id long, quality int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}.parquet")
    docs = tables["documents"]
    left = [{r["doc_id"] for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, out_dir)
        assert docs.columns == tables["documents"].columns
        left.append({r["doc_id"] for r in docs.collect()})
    ids = {r[0] for r in clean}
    assert left[1:] == [ids | {100, 101}, ids | {101}, ids]
    result = corpus_pipeline.run(spark, out_dir)
    assert result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    assert {r["doc_id"] for r in result.collect()} <= ids and result.count() > 40
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, tables["documents"].limit(0), out_dir).count() == 0


def test_short_benchmark_items_leave_clean_documents(spark, out_dir):
    items = [(1, "One"), (2, "two short words"), (3, "an item of just eight words counts whole")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    texts = [(1, "One of two short words."), (2, "Here an item of just eight words counts whole, too.")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_contaminated(spark, docs, out_dir).collect()] == [1]


def test_rows_that_share_or_lack_an_id_are_judged_by_themselves(spark, out_dir):
    rng = random.Random(8)
    one, two, three, passage = (" ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(60)) for _ in range(4))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    schema = "doc_id long, text string"
    copies = spark.createDataFrame([(1, one), (5, f"{one} end"), (5, two), (5, two), (5, three)], schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, copies, out_dir).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, one), (5, two), (5, three)])
    leaks = spark.createDataFrame([(None, one), (None, passage), (5, two), (5, f"{two} {passage}")], schema)
    kept = corpus_pipeline.drop_contaminated(spark, leaks, out_dir).collect()
    assert {tuple(r) for r in kept} == {(None, one), (5, two)}


def test_columns_of_any_name_pass_through(spark, out_dir):
    rng = random.Random(9)
    names = ["_id", "_copy", "_key", "key", "row", "id", "copies", "of", "link", "a.b"]
    texts = [" ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(40)) for _ in range(30)]
    docs = spark.createDataFrame(
        [(i, text, "en", "s", *[f"{name} of {i}" for name in names]) for i, text in enumerate(texts)],
        ["doc_id", "text", "lang", "source", *names],
    )
    spark.createDataFrame([(1, "nothing of the kind in any of these texts at all")], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{out_dir}/labels.parquet")
    want = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, out_dir)
        assert got.columns == docs.columns + (["shard", "slot"] if name == "sharding" else [])
        assert {tuple(r)[: len(docs.columns)] for r in got.collect()} == want
