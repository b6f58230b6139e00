"""The undirected graph behind the edge table: who is linked to whom, how tightly, through whom.

An identifier is an exact (value, type) pair, seen as source or neighbour, with neither part NULL.
Two different ones are linked if any edge row joins them, in either direction and however often.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idsift.session import saved


def number(salt: int, id_column: str, type_column: str) -> Column:
    """A 64-bit number for an identifier."""
    return F.xxhash64(F.lit(salt), id_column, type_column)


def numbered_links(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each linked pair once, as numbers ``a`` < ``b``, and the ``id`` and ``id_type`` of every ``node``.

    Numbers are hashes, so that no join is needed to find them and joins move few bytes. Should two
    identifiers get the same number, all are hashed anew with another salt.
    """
    whole, salt = edges.dropna(subset=["id", "id_type", "neighbour_id", "neighbour_id_type"]), 0
    while True:
        source, neighbour = number(salt, "id", "id_type"), number(salt, "neighbour_id", "neighbour_id_type")
        ends = whole.select(source.alias("node"), "id", "id_type").union(whole.select(neighbour, "neighbour_id", "neighbour_id_type"))
        names = saved(ends.distinct(), "names")
        if names.count() == names.select("node").distinct().count():
            break
        salt += 1
    pairs = whole.select(F.least(source, neighbour).alias("a"), F.greatest(source, neighbour).alias("b"))
    return saved(pairs.where("a <> b").distinct(), "linked-pairs"), names


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair in both directions."""
    return pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))


def link_counts(pairs: DataFrame) -> DataFrame:
    """``node`` and ``links``, the number of others linked to it."""
    return saved(both_ways(pairs).groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("links")), "degrees")


def neighbour_lists(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """``node`` and the ``others`` linked to it, a hub's in many lists of about a thousand.

    Executors keep the lists in the order of ``node``, so that joins on it neither move nor sort them.
    """
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ways = both_ways(pairs).withColumnRenamed("a", "node").repartition(parts, "node").join(degrees, "node")
    lists = ways.groupBy("node", F.expr("pmod(b, 1 + links div 1000)").alias("list")).agg(F.collect_list("b").alias("others"))
    return lists.select("node", "others").repartition(parts, "node").sortWithinPartitions("node").persist()


def core_numbers(edges: DataFrame) -> DataFrame:
    """``id``, ``id_type``, ``links`` and ``core`` of every linked identifier.

    ``core`` is the largest k for which the identifier belongs to a set of identifiers that are
    each linked to at least k others of the set. All start with their number of links. In each
    round, one falls to the largest k such that k of its neighbours stand at k or more, until none
    falls. Neighbours are counted per value before the shuffle, so a hub's are never gathered.
    After the first round, only those are looked at again that a neighbour has fallen below.
    """
    pairs, names = numbered_links(edges)
    degrees = link_counts(pairs)
    lists = neighbour_lists(pairs, degrees)
    core = degrees.select("node", F.col("links").alias("core"))
    shaken = core
    upwards = Window.partitionBy("b").orderBy(F.desc("level"))
    while True:
        ends = lists.join(shaken.withColumnRenamed("core", "own"), "node").select(F.col("node").alias("b"), F.explode("others").alias("node"), "own")
        standing = ends.join(core, "node").groupBy("b", "own", F.least("own", "core").alias("level")).agg(F.count(F.lit(1)).alias("n"))
        reached = standing.withColumn("n", F.sum("n").over(upwards)).groupBy("b", "own").agg(F.max(F.least("level", "n")).alias("now"))
        fallen = saved(reached.where("now < own").withColumnRenamed("b", "node"), "fallen")
        if fallen.isEmpty():
            break
        core = core.join(fallen, "node", "left").select("node", F.coalesce("now", "core").alias("core"))
        core = saved(core, "core-numbers")
        passed = lists.join(fallen, "node").select(F.explode("others").alias("node"), "now", "own")
        passed = passed.groupBy("node").agg(F.min("now").alias("low"), F.max("own").alias("high"))
        shaken = core.join(passed, "node").where("core > low and core <= high").select("node", "core")
    lists.unpersist()
    return names.join(degrees, "node").join(core, "node").select("id", "id_type", "links", "core")


def shared_neighbours(edges: DataFrame) -> DataFrame:
    """Each linked pair with ``shared``, the identifiers linked to both, and their ``overlap``.

    ``overlap`` is ``shared`` over the number of others linked to at least one of the two; 0 if
    there are none. Every three identifiers that are all linked are found once, from the one with the fewest
    links. Towards better-linked ones, nobody has more links than the square root of twice
    the number of pairs, so hubs cost no more than others.
    """
    pairs, names = numbered_links(edges)
    degrees = link_counts(pairs)
    ends = pairs.join(degrees.select(F.col("node").alias("a"), F.col("links").alias("a_links")), "a")
    ends = ends.join(degrees.select(F.col("node").alias("b"), F.col("links").alias("b_links")), "b")
    swap = F.expr("a_links > b_links or (a_links = b_links and a > b)")
    upwards = ends.select(
        *[F.when(swap, F.col(y)).otherwise(F.col(x)).alias(name) for x, y, name in (("a", "b", "low"), ("b", "a", "high"), ("a_links", "b_links", "low_links"), ("b_links", "a_links", "high_links"))]
    )
    upwards = saved(upwards, "links-upwards")
    first = upwards.select("low", F.col("high").alias("mid"), F.col("high_links").alias("mid_links"))
    second = upwards.select("low", F.col("high").alias("top"), F.col("high_links").alias("top_links"))
    corners = first.join(second, "low").where("mid_links < top_links or (mid_links = top_links and mid < top)").select("low", "mid", "top")
    closed = corners.join(upwards.select(F.col("low").alias("mid"), F.col("high").alias("top")), ["mid", "top"])
    sides = F.explode(F.array(*[F.struct(F.col(x).alias("low"), F.col(y).alias("high")) for x, y in (("low", "mid"), ("low", "top"), ("mid", "top"))]))
    sides = closed.select(sides.alias("side")).groupBy("side.low", "side.high").agg(F.count(F.lit(1)).alias("shared"))
    shared = F.coalesce("shared", F.lit(0)).cast("long")
    around = F.col("low_links") + F.col("high_links") - 2 - shared
    overlap = F.when(around > 0, shared / around).otherwise(0.0)
    counted = upwards.join(sides, ["low", "high"], "left").select("low", "high", shared.alias("shared"), overlap.alias("overlap"))
    named = F.struct("id", "id_type")
    told = counted.join(names.select(F.col("node").alias("low"), named.alias("one")), "low").drop("low")
    told = told.join(names.select(F.col("node").alias("high"), named.alias("other")), "high")
    told = told.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"), "shared", "overlap")
    return told.select("a.id", "a.id_type", F.col("b.id").alias("other_id"), F.col("b.id_type").alias("other_id_type"), "shared", "overlap")


def abuse_spread(edges: DataFrame, labels: DataFrame, follow: float = 0.85) -> DataFrame:
    """How closely links tie each linked identifier to those labelled abusive.

    ``labels`` has ``id``, ``id_type`` and ``label``; the seeds are its linked identifiers with label 1.
    ``rank`` is the share of time that a walker spends at an identifier who follows a random link with
    probability ``follow`` and else starts again at a random seed. ``suspicion`` is ``rank`` per link.
    Without seeds there are no rows.

    The equations for ``suspicion`` are symmetric and solved by conjugate gradients. What they still miss
    bounds the error of every rank: the rounds end when none can be off by 1e-9.
    """
    pairs, names = numbered_links(edges)
    known = names.join(labels.select("id", "id_type", "label"), ["id", "id_type"], "left")
    degrees = link_counts(pairs)
    nodes = saved(known.join(degrees, "node"), "labelled-nodes")
    seeds, most = nodes.agg(F.count_if(F.col("label") == 1), F.max("links")).first()
    if not seeds:
        return nodes.limit(0).select("id", "id_type", "links", "label", F.lit(0.0).alias("rank"), F.lit(0.0).alias("suspicion"))
    lists = neighbour_lists(pairs, degrees)
    # ``left`` is what the equations still miss, ``way`` the direction of the next step and ``pull`` what a step that way changes.
    zero = F.lit(0.0)
    start = F.when(F.col("label") == 1, (1 - follow) / seeds).otherwise(0.0)
    state = nodes.select("node", "links", zero.alias("suspicion"), start.alias("left"), zero.alias("way"), zero.alias("pull"))
    before = length = None
    while True:
        sent = lists.join(state.select("node", (F.col("left") / F.col("links")).alias("share")).where("share <> 0"), "node")
        got = sent.select(F.explode("others").alias("node"), "share").groupBy("node").agg(F.sum("share").alias("got"))
        state = state.join(got, "node", "left").withColumn("turn", F.col("left") - follow * F.coalesce("got", zero)).drop("got")
        state = saved(state, "spread")
        missed, bent = state.agg(F.sum(F.col("left") * F.col("left") / F.col("links")), F.sum(F.col("turn") * F.col("left") / F.col("links"))).first()
        if math.sqrt(missed * most) <= 1e-9 * (1 - follow):
            break
        keep = missed / before if before else 0.0
        length = missed / (bent - (keep * missed / length if before else 0.0))
        before = missed
        way, pull = F.col("left") / F.col("links") + keep * F.col("way"), F.col("turn") + keep * F.col("pull")
        state = state.select(
            "node", "links", (F.col("suspicion") + length * way).alias("suspicion"), (F.col("left") - length * pull).alias("left"), way.alias("way"), pull.alias("pull")
        )
    lists.unpersist()
    rank = F.greatest(F.col("suspicion"), zero) * F.col("links")
    told = nodes.join(state.select("node", rank.alias("rank")), "node")
    return told.select("id", "id_type", "links", "label", "rank", (F.col("rank") / F.col("links")).alias("suspicion"))
