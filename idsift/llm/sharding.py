"""Spread documents over shards of equal row counts while keeping linked documents together.

Balanced label propagation: documents start in the shard of their hash. In each round the
members of a link group vote, and the group moves to the shard where most of its members are, as
far as that shard has room. Rows without links then fill the shards to equal counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idsift.llm.tables import numbered, small_side, uniform
from idsift.session import saved

#: Rows that one task orders at a time when numbering.
PART_ROWS = 10_000


def assign_shards(rows: DataFrame, shards: int = 24, rounds: int = 4, seed: int = 5) -> DataFrame:
    """Assign each row of ``rows`` (``doc_id``, ``link``) to a shard.

    Rows with an equal ``link`` belong together; a null ``link`` has no group. Other columns are
    kept, but for ``shard``, ``slot`` and ``copy``, which are replaced. Returns the rows with
    ``copy`` (numbers the rows of one ``doc_id`` from 1), ``shard`` and ``slot`` (from 0 without
    gaps in the shard). Shard counts differ by one at most. A group larger than a shard is split.
    An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("copy", "shard", "slot")]
    same_id = Window.partitionBy("doc_id").orderBy("link", *[c for c in kept if c not in ("doc_id", "link")])
    base = saved(rows.select(*kept).withColumn("copy", F.row_number().over(same_id)), "shard-rows")
    total = base.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    parts = total // PART_ROWS + 1
    home = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "copy"), F.lit(shards)).cast("int")

    groups = saved(
        base.filter(F.col("link").isNotNull())
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("_members"))
        .filter("_members > 1"),
        "shard-groups",
    )
    linked = saved(
        base.join(small_side(groups), "link").select("doc_id", "copy", "link", "_members", home.alias("shard")), "shard-linked"
    )
    for turn in range(rounds):
        linked = saved(_vote(linked, quota, seed + turn), "shard-round")

    # Members beyond a full shard's quota join the rows without links, which fill the gaps.
    huge = F.col("_members") > max(min(quota), PART_ROWS)
    spread = F.when(huge, F.xxhash64("doc_id", "copy")).otherwise(F.xxhash64("link"))
    placed = numbered(linked, "shard", F.pmod(spread, F.lit(parts)), [F.col("link"), F.col("doc_id"), F.col("copy")], "_place")
    settled = saved(placed.filter(F.col("_place") < _pick(quota, F.col("shard"))).select("doc_id", "copy", "shard"), "shard-settled")
    held = {r["shard"]: r["n"] for r in settled.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per shard
    ends, end = [], 0
    for s in range(shards):
        end += quota[s] - held.get(s, 0)
        ends.append(end)
    by_id = F.pmod(F.xxhash64("doc_id", "copy"), F.lit(parts))
    loose = base.join(settled, _same_row(base, settled), "left_anti").select("doc_id", "copy").withColumn("_one", F.lit(0))
    filled = numbered(loose, "_one", by_id, [F.col("doc_id"), F.col("copy")], "_place")
    into = F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e <= F.col("_place")))
    shard_of = saved(settled.union(filled.select("doc_id", "copy", into.cast("int"))), "shard-of-row")
    slots = numbered(shard_of, "shard", by_id, [F.col("doc_id"), F.col("copy")], "slot").select(
        F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), "shard", "slot"
    )
    both = base["doc_id"].eqNullSafe(slots["_id"]) & (base["copy"] == slots["_copy"])
    return base.join(slots, both).drop("_id", "_copy")


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["copy"] == b["copy"])


def _pick(values: list[int], index: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), index)


def _vote(linked: DataFrame, quota: list[int], seed: int) -> DataFrame:
    """One round: groups move to the shard that holds most of their members, where there is room."""
    votes = linked.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("_votes"))
    best = votes.groupBy("link").agg(
        F.max(F.struct("_votes", F.xxhash64(F.lit(seed), "link", "shard").alias("tie"), "shard")).alias("_best"),
        F.sum("_votes").alias("_size"),
    )
    best = saved(best.select("link", F.col("_best.shard").alias("_to"), F.col("_best._votes").alias("_there"), "_size"), "shard-votes")
    # Rows that want to come, and rows that want to stay, by shard: at most one row per shard.
    wish = {r["_to"]: (r["come"], r["stay"]) for r in best.groupBy("_to").agg(
        F.sum(F.col("_size") - F.col("_there")).alias("come"), F.sum("_there").alias("stay")).collect()}
    room = [min(1.0, max(0, q - wish.get(s, (0, 0))[1]) / max(1, wish.get(s, (0, 0))[0])) for s, q in enumerate(quota)]
    # A group moves as a whole; one that no shard can hold moves row by row.
    draw = F.when(F.col("_members") > min(quota), uniform(seed, F.col("doc_id"), F.col("copy"))).otherwise(uniform(seed, F.col("link")))
    share = F.get(F.array(*[F.lit(float(r)) for r in room]), F.col("_to"))
    return linked.join(small_side(best), "link").select(
        "doc_id", "copy", "link", "_members", F.when(draw <= share, F.col("_to")).otherwise(F.col("shard")).alias("shard")
    )
