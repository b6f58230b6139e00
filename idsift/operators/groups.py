"""Groups of identifiers that lasting links tie together: the accounts and devices behind one user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idsift.operators.components import connected_components
from idsift.operators.graph import utc_day
from idsift.operators.ranking import with_rank
from idsift.session import saved


def lasting_links(edges: DataFrame) -> DataFrame:
    """Pairs of different identifiers seen together on two or more UTC dates, once each: ``a`` > ``b``.

    An identifier is a struct of ``id`` and ``id_type``. Edge rows with a NULL in either, or
    without a time, don't count. The first and last time of a pair settle it, so map tasks
    reduce repeated links before the shuffle.
    """
    source = F.struct("id", "id_type")
    neighbour = F.struct(F.col("neighbour_id").alias("id"), F.col("neighbour_id_type").alias("id_type"))
    whole = edges.dropna(subset=["id", "id_type", "neighbour_id", "neighbour_id_type", "observed_at"])
    pairs = whole.select(F.greatest(source, neighbour).alias("a"), F.least(source, neighbour).alias("b"), "observed_at")
    seen = pairs.where("a <> b").groupBy("a", "b").agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    return seen.where(utc_day("first") < utc_day("last")).select("a", "b")


def identity_groups(edges: DataFrame, max_links: int = 20) -> DataFrame:
    """Identifiers that chains of lasting links join, each with its group's smallest member and size.

    Identifiers with more than ``max_links`` lasting links are hubs, such as the zeroed device id.
    They are found once, over all links, and left out with their links.
    """
    links = saved(lasting_links(edges), "lasting-links")
    ends = links.select(F.explode(F.array("a", "b")).alias("hub"))
    hubs = saved(ends.groupBy("hub").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > int(max_links)).select("hub"), "hubs")
    kept = links.join(hubs, links["a"] == hubs["hub"], "left_anti").join(hubs, links["b"] == hubs["hub"], "left_anti")
    groups = saved(connected_components(kept), "identity-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(sizes, "component").select(
        "node.id", "node.id_type", F.col("component.id").alias("group_id"), F.col("component.id_type").alias("group_id_type"), "members"
    )


def group_cases(groups: DataFrame, labels: DataFrame, flagged: DataFrame, attempts: DataFrame) -> DataFrame:
    """Rank the groups of :func:`identity_groups` as cases to investigate.

    ``reviewed`` members have a current label, ``abusive`` ones the label 1. ``flagged`` members have no
    label and an anomaly score above the cutoff, so a verdict outweighs the model. ``attempts`` are
    requests by any member, retries counted once. Groups with more abusive and flagged members come
    first, then those with more attempts.
    """
    known = labels.select("id", "id_type", "label")
    scored = flagged.where("is_anomaly").select("id", "id_type", "is_anomaly").distinct()
    tried = attempts.select("request_id", "id", "id_type").distinct().groupBy("id", "id_type").agg(F.count(F.lit(1)).alias("tries"))
    members = groups.join(known, ["id", "id_type"], "left").join(scored, ["id", "id_type"], "left").join(tried, ["id", "id_type"], "left")
    cases = members.groupBy("group_id", "group_id_type", "members").agg(
        F.count("label").alias("reviewed"),
        F.count_if(F.col("label") == 1).alias("abusive"),
        F.count_if(F.col("label").isNull() & F.col("is_anomaly")).alias("flagged"),
        F.coalesce(F.sum("tries"), F.lit(0)).alias("attempts"),
    )
    found = cases.withColumn("_all", F.lit(0)).withColumn("_weight", F.col("abusive") + F.col("flagged"))
    ranked = with_rank(found, "_all", [F.desc("_weight"), F.desc("attempts"), F.asc("group_id"), F.asc("group_id_type")])
    return ranked.drop("_all", "_weight")
