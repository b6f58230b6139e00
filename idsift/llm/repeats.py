"""Remove passages that occur more than once in a corpus, down to the word.

Fixed-block anchors: every text is cut into blocks of consecutive words that don't overlap, and
the blocks are indexed. Every run of a block's length at any word then probes the index. A
passage of the wanted length always holds a whole block, so each repeat leaves an anchor. Around
anchors, whole windows are compared to extend the hits to the maximal repeats.

Hashes travel packed in binary columns, one row per pack of texts and bucket of hashes, which
takes a few bytes a word instead of a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idsift.llm.hashing import packs, run_hashes
from idsift.session import saved

PACK_WORDS = 1 << 20
#: Hashes that one bucket holds on average.
BUCKET_HASHES = 1 << 21
_PACKED = pa.schema([("bucket", pa.int32()), ("pack", pa.int64()), ("hashes", pa.binary()), ("places", pa.binary()), ("keys", pa.binary())])
_PACKED_SQL = "bucket int, pack long, hashes binary, places binary, keys binary"


def _planes(values: np.ndarray, count: int) -> bytes:
    """The low ``count`` bytes of each value, byte position by byte position, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize)[:, :count].T).tobytes()


def _from_planes(data: bytes, count: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(count, -1)
    out = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    out[:, :count] = planes.T
    return out.view(kind).ravel()


def _places(at: np.ndarray) -> bytes:
    return _planes(np.diff(at, prepend=0).astype(np.uint32), 4)


def _at(places: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(places, 4, np.uint32), dtype=np.int64)


def _near(at: np.ndarray, before: int, after: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie from ``before`` ahead of a place in ``at`` to ``after`` past it."""
    edge = np.zeros(total + 1, np.int64)
    np.add.at(edge, np.maximum(at - before, 0), 1)
    np.add.at(edge, np.minimum(at + after + 1, total), -1)
    return np.cumsum(edge[:-1]) > 0


def _repeated_runs(texts: DataFrame, length: int, step: int, width: int, buckets: int, around: int | None = None) -> DataFrame:
    """Find runs of ``length`` words that occur again: ``key`` and ``places`` (packed first words).

    Runs at every ``step``-th word of a text are indexed, all runs probe. ``width`` bytes of each
    hash are compared besides its bucket. ``texts`` has ``key`` and ``text``. With ``around``,
    it also has the packed ``places`` of anchors of that many words, and only runs that hold an
    anchor take part. Runs found twice in one pack are known to repeat and travel once.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = TaskContext.get().partitionId() << 32
        for batch in batches:
            if around is not None:
                batch = batch.filter(batch.column("places").is_valid())
            for rows, words, bounds in packs(batch, PACK_WORDS):
                hashes, first = run_hashes(words, bounds, length)
                if around is not None:
                    anchors = [_at(p.as_py()) + b for p, b in zip(batch.column("places")[rows], bounds)]
                    held = _near(np.concatenate(anchors), length - around, 0, len(words))[first]
                    hashes, first = hashes[held], first[held]
                if not len(first):
                    continue
                pack += 1
                local = first - bounds[np.searchsorted(bounds, first, "right") - 1]
                indexed = (local % step == 0).astype(np.uint64)
                order = np.argsort(hashes)
                same = hashes[order][1:] == hashes[order][:-1]
                again, later = np.zeros((2, len(order)), bool)
                again[order[1:][same]] = again[order[:-1][same]] = True
                later[order[1:][same]] = True
                indexed[again] = 1
                bucket = ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint32)
                value = (hashes << np.uint64(1)) | indexed if width < 8 else (hashes & ~np.uint64(1)) | indexed
                sent = np.flatnonzero(~later)
                sent = sent[np.argsort(bucket[sent], kind="stable")]
                cuts = np.flatnonzero(np.diff(bucket[sent], prepend=-1))
                keys = batch.column("key")[rows].to_numpy(zero_copy_only=False).astype(np.int64)
                out = [[-1 - pack % buckets], [pack], [b""], [_places(first[again])], [keys.tobytes() + bounds[:-1].tobytes()]]
                for part in np.split(sent, cuts[1:]) if len(sent) else []:
                    for column, x in zip(out, (int(bucket[part[0]]), pack, _planes(value[part], width), _places(first[part]), None)):
                        column.append(x)
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(out, _PACKED)], schema=_PACKED)

    def match(group: pa.Table) -> pa.Table:
        if group.column("bucket")[0].as_py() < 0:  # what a pack knows of itself
            return group.select(["pack", "places", "keys"])
        rows = group.column("hashes").to_pylist()
        values = np.concatenate([_from_planes(r, width, np.uint64) for r in rows])
        ends = np.cumsum([len(r) // width for r in rows])
        order = np.argsort(values)
        run = values[order] >> np.uint64(1)
        new = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        size = np.diff(np.append(new, len(run)))
        index = np.add.reduceat((values[order] & np.uint64(1)).astype(np.int64), new)
        hit = np.zeros(len(values), bool)
        hit[order] = np.repeat((size > 1) & (index > 0), size)
        packed, places = [], []
        for number, part, row in zip(group.column("pack").to_pylist(), np.split(hit, ends[:-1]), group.column("places")):
            if part.any():
                packed.append(number)
                places.append(_places(_at(row.as_py())[part]))
        return pa.table([pa.array(packed, pa.int64()), pa.array(places, pa.binary()), pa.nulls(len(packed), pa.binary())], ["pack", "places", "keys"])

    def by_text(group: pa.Table) -> pa.Table:
        at = np.unique(np.concatenate([_at(p.as_py()) for p in group.column("places")]))
        known = np.frombuffer(next(k for k in group.column("keys").to_pylist() if k is not None), np.int64)
        keys, starts = np.split(known, 2)
        owner = np.searchsorted(starts, at, "right") - 1
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        parts = np.split(at, cuts[1:]) if len(at) else []
        found = [(int(keys[o]), _places(p - starts[o])) for o, p in zip(owner[cuts], parts)]
        return pa.table([pa.array([k for k, _ in found], pa.int64()), pa.array([p for _, p in found], pa.binary())], ["key", "places"])

    hits = (
        texts.mapInArrow(spread, _PACKED_SQL)
        .groupBy("bucket")
        .applyInArrow(match, "pack long, places binary, keys binary")
    )
    return hits.groupBy("pack").applyInArrow(by_text, "key long, places binary")


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word that lies in a run of ``window`` words which occurs anywhere else.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns for every row
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by one space.
    Words are runs of anything but ASCII white space, compared unchanged. A repeat within one
    text counts, too, and so does a repeated row. A null text has no words. Shorter texts than
    ``window`` words stay whole. An empty table gives an empty result.
    """
    block = (window + 1) // 2
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // (6 * BUCKET_HASHES))
    anchors = saved(_merged(_repeated_runs(texts.drop("doc_id"), block, block, 5, buckets)), "repeat-anchors")
    # The text side of both joins is the same exchange, so the texts are shuffled once.
    near = texts.join(anchors, "key", "left")
    repeats = _merged(_repeated_runs(near, window, 1, 8, buckets, around=block))
    schema = docs.select("doc_id").schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                counts.append(len(words))
                if places.is_valid:
                    drop = _near(_at(places.as_py()), 0, window - 1, len(words))
                    words = [words[i] for i in np.flatnonzero(~drop)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return texts.join(repeats, "key", "left").select("doc_id", "text", "places").mapInArrow(remove, schema)


def _merged(found: DataFrame) -> DataFrame:
    """One row per text: equal rows of the table have equal places."""
    return found.groupBy("key").agg(_any("places").alias("places"))


def _any(name: str) -> Column:
    return F.max_by(name, F.octet_length(name))
