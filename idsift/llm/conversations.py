"""Repair the turns of conversations with the fewest and cheapest edits.

A sound conversation has an optional system turn, then user and assistant in turn. The edits are
found by shortest paths over the turns. Every path is one integer: its high digits hold the cost,
its low digits the letters of the edits from the left, padded with zeros at the end. So the
smallest integer is the cheapest way, and of equally cheap ones the first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idsift.session import saved

SPACE = " \t\n\x0b\f\r"
SOUND_PAIRS = ("su", "ua", "au")
#: Letters of the edits in alphabetical order; a letter's digit is its place here, from 1.
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: States of a conversation (nothing yet, after system, user, assistant): what may follow, and where it leads.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
#: Turns whose edits are held in one integer; the digits that they can take, of three bits each.
BLOCK = 64
WIDTH = 3 * BLOCK + 2
COST = 2 + 3 * WIDTH  # the bits below the cost: two for the way taken before the block, then the digits


def _add(value: int, edit: int, extra: int = 0) -> int:
    digits = value & ((1 << 3 * WIDTH) - 1)
    free = ((digits & -digits).bit_length() - 1) // 3 if digits else WIDTH
    return value + ((COSTS[edit] + extra) << COST) + (edit << 3 * (free - 1))


def _inserted(ways: dict[int, int]) -> dict[int, int]:
    """The best ways after up to two inserted turns."""
    best, last = dict(ways), ways
    for _ in range(2):
        more: dict[int, int] = {}
        for state, value in last.items():
            for role, to in FOLLOWS[state].items():
                if role != "s":
                    more[to] = min(more.get(to, _add(value, INSERT)), _add(value, INSERT))
        for state, value in more.items():
            best[state] = min(best.get(state, value), value)
        last = more
    return best


def _edited(ways: dict[int, int], role: str, fault: str) -> dict[int, int]:
    """The best ways after one more turn is kept, given another role or deleted."""
    best: dict[int, int] = {}
    for state, value in _inserted(ways).items():
        steps = [(state, _add(value, DELETE))]
        if fault not in ("blank", "duplicate"):
            extra = int(fault == "truncated")
            steps += [(to, _add(value, KEEP, extra)) for name, to in FOLLOWS[state].items() if name == role]
            steps += [(to, _add(value, REROLE, extra)) for name, to in FOLLOWS[state].items() if name != "s"]
        for to, step in steps:
            best[to] = min(best.get(to, step), step)
    return best


def _letters(value: int) -> str:
    digits = [value >> 3 * i & 7 for i in range(WIDTH - 1, -1, -1)]
    return "".join(LETTERS[d - 1] for d in digits if d)


def cheapest_edits(turns: Sequence[tuple[str, str]]) -> str:
    """The letters of the cheapest edits for turns given as initial of the role and fault.

    Long conversations go block by block. Every state keeps one best way; the order of these ways
    stands for their letters when the next block compares them. Each way ends with the edit of the
    same turn, so that none is the beginning of another and the order can't change later.
    """
    ways, blocks = {0: 0}, []
    for start in range(0, len(turns), BLOCK):
        for role, fault in turns[start : start + BLOCK]:
            ways = _edited(ways, role, fault)
        if start + BLOCK >= len(turns):
            ended = _inserted(ways)
            ways = {0: min(ended[state] for state in ENDS if state in ended)}
        below = (1 << COST) - 1
        ranked = sorted(ways.items(), key=lambda way: way[1] & below)
        blocks.append([((value & below) >> 3 * WIDTH, _letters(value)) for _, value in ranked])
        ways = {state: (value >> COST << COST) + (rank << 3 * WIDTH) for rank, (state, value) in enumerate(ranked)}
    edits, rank = [], 0
    for block in reversed(blocks):
        rank, letters = block[rank]
        edits.append(letters)
    return "".join(reversed(edits))


@lru_cache(1 << 16)
def _short_edits(turns: tuple[tuple[str, str], ...]) -> str:
    """The same for short conversations, most of which are alike."""
    return cheapest_edits(turns)


def find_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of every conversation and find what is wrong with each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns
    these with ``place`` (from 0, by ``turn``, nulls first, then role and text), ``fault``,
    ``illegal`` (whether this role may not follow the one before) and ``new_turn`` (whether the
    number differs from the one before; false for null). The fault is the first that holds of
    ``blank`` (null, or nothing but ASCII white space), ``duplicate`` (an earlier turn has the same
    role and text) and ``truncated`` (doesn't end with one of ``.!?``), else null. Rows without a
    ``conv_id`` form one conversation.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    role = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    fault = F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    placed = turns.select(
        "conv_id",
        "turn",
        "role",
        "text",
        (F.row_number().over(by_turn) - 1).cast("long").alias("place"),
        fault.alias("fault"),
        F.concat(F.lag(role).over(by_turn), role).alias("_pair"),
        F.coalesce(F.col("turn") != F.lag("turn").over(by_turn), F.col("turn").isNotNull()).alias("new_turn"),
    )
    return placed.select("conv_id", "turn", "role", "text", "place", "fault", F.coalesce(~F.col("_pair").isin(*SOUND_PAIRS), F.lit(False)).alias("illegal"), "new_turn")


def count_faults(found: DataFrame) -> DataFrame:
    """Faults of each conversation from :func:`find_faults`: ``gaps`` in the numbers of its turns,
    ``blank``, ``duplicate`` and ``truncated`` turns, and ``illegal`` changes of role."""
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    kinds = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    return found.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *kinds, F.count_if("illegal").alias("illegal"))


def _id_type(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[pa.RecordBatch]]:
    """The type of the first column, and all batches."""
    first = next(batches, None)
    return (pa.null(), iter(())) if first is None else (first.schema.field(0).type, chain([first], batches))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
    """Rows by conversation, from batches in which those of one follow each other; ``conv_id`` comes first."""
    own, rows = None, []
    for batch in batches:
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and conv_id != own:
                yield own, rows
                rows = []
            own = conv_id
            rows.append(tuple(row))
    if rows:
        yield own, rows


def repair_conversations(found: DataFrame) -> DataFrame:
    """Edit the turns of :func:`find_faults` until every conversation is sound.

    A turn is kept (``K``, free), gets the role user or assistant (``R``, 2) or is deleted (``D``,
    3), as blank and duplicate ones must be. Empty turns can be inserted (``I``, 2). A truncated turn
    that stays costs 1 more. The cheapest edits are taken; of equally cheap ones, those whose letters
    come first in the alphabet. Returns a row per edit: ``conv_id``, ``step`` (from 0), ``edit``,
    ``cost``, ``turn``, ``role`` and ``text``. Without the rows edited by ``D``, these are the
    repaired conversations. The task that plans a conversation holds its roles and faults, never
    its texts.
    """
    found = saved(found, "conversation-faults")
    kind = found.schema["conv_id"].dataType.simpleString()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, batches = _id_type(batches)
        names = ["conv_id", "step", "edit", "cost", "_place", "_role"]
        out: list[list] = [[] for _ in names]
        types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for conv_id, turns in _conversations(batches):
            known = tuple((role, fault or "") for _, role, fault in turns)
            state, place = 0, 0
            for step, edit in enumerate(_short_edits(known) if len(known) <= 2 * BLOCK else cheapest_edits(known)):
                at, role, extra = place, None, 0
                if edit == "I":
                    at = None
                else:
                    extra = int(edit != "D" and known[place][1] == "truncated")
                    place += 1
                if edit != "D":
                    initial = known[at][0] if edit == "K" else "u" if "u" in FOLLOWS[state] else "a"
                    state = FOLLOWS[state][initial]
                    role = None if edit == "K" else "user" if initial == "u" else "assistant"
                for column, value in zip(out, (conv_id, step, edit, COSTS[LETTERS.index(edit) + 1] + extra, at, role)):
                    column.append(value)
            if len(out[0]) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=names)
                out = [[] for _ in names]
        if out[0]:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=names)

    narrow = found.select("conv_id", "place", F.substring(F.coalesce("role", F.lit("")), 1, 1).alias("initial"), "fault")
    edits = narrow.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        plan, f"conv_id {kind}, step long, edit string, cost long, _place long, _role string"
    )
    own = found.select(F.col("conv_id").alias("_conv"), "place", "turn", "role", "text")
    joined = edits.join(own, edits["conv_id"].eqNullSafe(own["_conv"]) & (edits["_place"] == own["place"]), "left")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return joined.select("conv_id", "step", "edit", "cost", "turn", F.coalesce("_role", "role").alias("role"), text.alias("text"))


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """``conv_id``, ``cost``, ``audit`` (the letters of all edits in order) and ``repaired_sha256`` of each conversation.

    The digest is taken over ``role:text`` of the turns that stay, joined by line feeds. Texts are
    hashed as they pass, so no conversation is held in memory.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, batches = _id_type(batches)
        done: list[tuple] = []
        own, audit, cost, sha, first = None, [], 0, hashlib.sha256(), True

        def report(least: int) -> Iterator[pa.RecordBatch]:
            if len(done) >= least:
                types = (id_type, pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=["conv_id", "cost", "audit", "repaired_sha256"])
                done.clear()

        for batch in batches:
            for conv_id, _, edit, paid, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if audit and conv_id != own:
                    done.append((own, cost, "".join(audit), sha.hexdigest()))
                    audit, cost, sha, first = [], 0, hashlib.sha256(), True
                own, cost = conv_id, cost + paid
                audit.append(edit)
                if edit != "D":
                    sha.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                    first = False
            yield from report(50_000)
        if audit:
            done.append((own, cost, "".join(audit), sha.hexdigest()))
        yield from report(1)

    rows = repaired.select("conv_id", "step", "edit", "cost", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return rows.mapInArrow(digest, f"conv_id {kind}, cost long, audit string, repaired_sha256 string")
