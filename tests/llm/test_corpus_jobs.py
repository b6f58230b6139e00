"""Digest columns of the corpus jobs, worked out again in plain Python. All texts are made up for these tests."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

from idsift.llm import jobs


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digest_columns(spark, out_dir):
    passage = " ".join(f"word{i}" for i in range(40))
    texts = {1: f"One {passage}\nend", 2: f"{passage}  two", 3: None, 4: "", 5: "Für Élise", 6: "Für Élise", 12: "a final text"}
    docs = [(i, text, "en", "web") for i, text in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{out_dir}/documents.parquet")
    items = [(10, " ".join(f"WORD{i}" for i in range(12))), (9, "word20, word21"), (8, "missing")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")

    found = {r["doc_id"]: r for r in jobs.benchmark_passages(spark, out_dir).collect()}
    for i in texts:
        hit = i in (1, 2)
        assert (found[i]["n_hit"], found[i]["n_items"], found[i]["items_sha256"]) == ((14, 2, digest("10,9")) if hit else (0, 0, digest("")))

    kept = {r["doc_id"]: r for r in jobs.repeated_passages(spark, out_dir).collect()}
    left = {1: "One end", 2: "two"} | {i: text or "" for i, text in texts.items() if i > 2}
    assert {i: (r["n_removed"], r["kept_sha256"]) for i, r in kept.items()} == {i: (40 if i < 3 else 0, digest(left[i])) for i in texts}

    shards, sizes = defaultdict(set), Counter()
    for r in jobs.document_shards(spark, out_dir).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 8, zlib.crc32(data), "rows", None)
        sizes[r["shard"]] += 1
        shards[r["shard"]].add(r["slot"])
    assert max(sizes.values()) == 1 and all(slots == {0} for slots in shards.values())

    for r in jobs.text_languages(spark, out_dir).collect():
        text = texts[r["doc_id"]]
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2)
        assert r["lang_pred"] == ("en" if re.search(r"\w", text or "") else "und") and 0 <= r["score"] <= 1
