"""Join documents whose sets of word shingles overlap by a given Jaccard similarity.

Documents with equal sets form a class, of which one member takes part. Minhash bands gather
classes that may be similar into regions. Inside a region the join uses that Jaccard distance is
a metric: a pivot links everything in its ball at once, the triangle inequality leaves only a
window of documents around the ball to compare with it, and the rest is joined the same way with
a new pivot. Links are decided on whole shingle sets, in integers.

A region too large for one task is cut into blocks. Each block is joined by itself and then with
the first block, which unites most of a group of near copies. What is still outside the region's
largest component is compared with every block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from idsift.llm.hashing import BASE, mix, packs, run_hashes, word_hashes
from idsift.operators.components import connected_components
from idsift.session import saved

PACK_WORDS = 1 << 18
#: Minhash values that make a band's key, and bands. A pair at similarity 0.85 shares no band
#: with a probability of 2e-9, one at 0.8 with 5e-6.
BAND_ROWS, BANDS = 7, 52
#: Shingles that one task joins: about 30 MB of text.
BLOCK_SHINGLES = 1 << 22


def shingle_sets(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text and their bounds; a shorter text is one shingle."""
    hashes, first = run_hashes(words, bounds, length)
    cuts = np.searchsorted(first, bounds)
    sets = []
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if a < b:
            sets.append(np.unique(hashes[a:b]))
        else:
            few = words[bounds[i] : bounds[i + 1]]
            sets.append(run_hashes(few, np.array([0, len(few)]), len(few))[0][:1] + np.uint64(len(few)) if len(few) else few)
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _sketches(docs: DataFrame, length: int, bands: int, rows: int) -> DataFrame:
    """Per document: ``text_key``, ``n_shingles``, ``set_id`` (equal for equal sets) and the ``bands`` keys."""
    factors = (mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = docs.drop("text").schema.add("n_shingles", "long").add("set_id", "long").add("bands", ArrayType(LongType()))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words, bounds in packs(batch, PACK_WORDS, lower=True):
                shingles, cuts = shingle_sets(words, bounds, length)
                size = np.diff(cuts)
                some, starts = size > 0, cuts[:-1][size > 0]
                sums, keys = np.zeros(len(size), np.uint64), np.zeros((len(size), bands), np.uint64)
                if len(starts):
                    sums[some] = mix(np.add.reduceat(mix(shingles), starts) + size[some].astype(np.uint64))
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for i, factor in enumerate(factors):
                        least = np.minimum.reduceat(short * factor, starts).astype(np.uint64)
                        keys[some, i // rows] = mix(keys[some, i // rows] * np.uint64(BASE) + least + np.uint64(i))
                null = pa.array(~some)
                offsets = np.concatenate([[0], np.cumsum(np.where(some, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[part],
                        batch.column("text_key")[part],
                        pa.array(size, pa.int64()),
                        pc.if_else(null, None, pa.array(sums.view(np.int64))),
                        pa.ListArray.from_arrays(offsets, keys[some].view(np.int64).ravel()),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "set_id", "bands"],
                )

    return docs.mapInArrow(sketch, schema)


class _Sets:
    """Shingle sets of one region, with shingles numbered from 0."""

    def __init__(self, shingles: np.ndarray, cuts: np.ndarray):
        values, self.items = np.unique(shingles, return_inverse=True)
        self.cuts, self.size = cuts, np.diff(cuts)
        self.mark = np.zeros(len(values), np.int32)

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """Size of the intersection of a set with each of ``others``."""
        own = self.items[self.cuts[one] : self.cuts[one + 1]]
        self.mark[own] = 1
        size = self.size[others]
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(self.cuts[others] - (ends - size), size)
        found = np.add.reduceat(self.mark[self.items[at]], ends - size)
        self.mark[own] = 0
        return found


def metric_components(sets: _Sets, percent: int) -> np.ndarray:
    """Number the components of sets that are linked at a similarity of ``percent`` or more."""
    limit = 1 - percent / 100 + 1e-9
    parent = np.arange(len(sets.size))
    rest = np.arange(len(sets.size))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    while len(rest) > 1:
        pivot = rest[0]
        both = sets.shared(pivot, rest)
        union = sets.size[rest] + sets.size[pivot] - both
        far = 1 - both / union
        ball = 100 * both >= percent * union
        inner, inner_far = rest[ball], far[ball]
        parent[[root(i) for i in inner]] = root(pivot)
        # A set outside the ball can only link to one inside from within twice the distance.
        for one, d in zip(rest[~ball & (far <= 2 * limit)], far[~ball & (far <= 2 * limit)]):
            window = inner[np.abs(inner_far - d) <= limit]
            if len(window):
                both = sets.shared(one, window)
                if np.any(100 * both >= percent * (sets.size[window] + sets.size[one] - both)):
                    parent[root(one)] = root(pivot)
        rest = rest[~ball]
    return np.array([root(i) for i in range(len(parent))])


def cross_links(sets: _Sets, labels: np.ndarray, asks: np.ndarray, percent: int) -> np.ndarray:
    """Unite the labels of sets that are linked, comparing those that ``asks`` marks with all others.

    Sets of one label are known to be connected and are not compared. Distances to a pivot leave
    only a window of the others to compare.
    """
    limit = 1 - percent / 100 + 1e-9
    labels, others = labels.copy(), np.flatnonzero(~asks)
    if not len(others):
        return labels
    everyone = np.arange(len(labels))
    both = sets.shared(others[0], everyone)
    far = 1 - both / (sets.size + sets.size[others[0]] - both)
    for one in np.flatnonzero(asks):
        window = others[(labels[others] != labels[one]) & (np.abs(far[others] - far[one]) <= limit)]
        if len(window):
            both = sets.shared(one, window)
            hit = 100 * both >= percent * (sets.size[window] + sets.size[one] - both)
            same = np.unique(np.append(labels[window[hit]], labels[one]))
            labels[np.isin(labels, same)] = same[0]
    return labels


def _relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``node``, ``label``) after uniting the labels that ``links`` joins."""
    united = connected_components(links).select(F.col("node").alias("label"), "component")
    return saved(labels.join(united, "label", "left").select("node", F.coalesce("component", "label").alias("label")), "shingle-labels")


def _join_blocks(members: DataFrame, labels: DataFrame, length: int, percent: int, block_shingles: int) -> DataFrame:
    """Unite the labels of linked sets in different blocks of a region.

    ``members`` has ``node``, ``region``, ``block``, ``blocks``, ``n_shingles`` and ``text``.
    """

    def join(group: pa.Table) -> pa.Table:
        batch = group.combine_chunks().to_batches()[0]
        before, asks = batch.column("label").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        after = cross_links(_Sets(*shingle_sets(*word_hashes(batch.column("text"), lower=True), length)), before, asks, percent)
        links = np.unique(np.stack([before, after], axis=1)[before != after], axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    def links(asking: DataFrame, asked: DataFrame) -> DataFrame:
        columns = ["region", "block", "part", "label", "text"]
        both = asking.select(*columns, F.lit(True).alias("asks")).unionByName(asked.select(*columns, F.lit(False).alias("asks")))
        return both.groupBy("region", "block", "part").applyInArrow(join, "a long, b long")

    now = members.join(labels, "node")
    others = F.explode(F.sequence(F.lit(1), F.col("blocks") - 1)).alias("block")
    first = now.filter("block = 0").select("region", others, F.lit(0).alias("part"), "label", "text")
    labels = _relabelled(labels, links(now.filter("block > 0").withColumn("part", F.lit(0)), first))

    now = members.join(labels, "node")
    totals = now.groupBy("region", "label").agg(F.sum("n_shingles").alias("total"))
    largest = totals.groupBy("region").agg(F.max_by("label", F.struct("total", "label")).alias("largest"))
    left = totals.join(largest, "region").filter("label <> largest")
    parts = left.groupBy("region", "largest").agg(F.ceil(F.sum("total") / block_shingles).cast("int").alias("parts"))
    now = now.join(saved(parts, "shingle-parts"), "region")
    part = F.pmod(F.xxhash64(F.lit("part"), "node"), F.col("parts")).cast("int").alias("part")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    asking = now.filter("label <> largest").select("region", every, part, "label", "text")
    asked = now.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return _relabelled(labels, links(asking, asked))


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Sets hold the distinct runs
    of ``length`` words, A-Z taken as a-z. A shorter text is one shingle. Null texts and texts
    without words have an empty set and link with nothing. Returns for every row ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links. Rows that
    repeat a ``doc_id`` are copies or near copies like any others. A row without a ``doc_id``
    belongs to the group of equal sets and makes no links. An empty table gives an empty result.
    ``block_shingles`` bounds the memory of a task and never changes the result.
    """
    sketches = saved(_sketches(docs, length, BANDS, BAND_ROWS), "shingle-sketches")
    classes = saved(
        sketches.filter("set_id is not null and doc_id is not null")
        .groupBy(F.col("set_id").alias("node"))
        .agg(F.min(F.struct("doc_id", "text_key")).alias("one"), F.min("n_shingles").alias("n_shingles"), F.min_by("bands", "doc_id").alias("bands"))
        .select("node", "one.*", "n_shingles", "bands"),
        "shingle-classes",
    )
    keys = classes.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("_last")).filter("first < _last")
    near = keys.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b"))
    regions = connected_components(near).withColumnRenamed("component", "region")
    weighed = regions.join(classes.drop("bands"), "node")
    cut = weighed.groupBy("region").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
    placed = saved(weighed.join(cut, "region").select("*", block), "shingle-regions")

    def join(group: pa.Table) -> pa.Table:
        batch = group.combine_chunks().to_batches()[0]
        nodes = batch.column("node").to_numpy()
        component = metric_components(_Sets(*shingle_sets(*word_hashes(batch.column("text"), lower=True), length)), percent)
        return pa.table({"node": nodes, "label": nodes[component]})

    def with_text(nodes: DataFrame) -> DataFrame:
        # Regions grow with the documents, so they are never broadcast, whatever their size here.
        texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        return texts.join(nodes.hint("merge"), ["doc_id", "text_key"]).dropDuplicates(["node"])

    joined = with_text(placed).select("region", "block", "node", "text").groupBy("region", "block").applyInArrow(join, "node long, label long")
    labels = saved(joined, "shingle-labels")
    large = placed.filter("blocks > 1")
    if not large.isEmpty():
        labels = _join_blocks(saved(with_text(large), "shingle-blocks"), labels, length, percent, block_shingles)
    named = classes.select("node", "doc_id").join(labels, "node", "left").select("node", "doc_id", F.coalesce("label", "node").alias("label"))
    least = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    of_set = named.join(least, "label").select(F.col("node").alias("set_id"), "component_id")
    return sketches.join(of_set, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
