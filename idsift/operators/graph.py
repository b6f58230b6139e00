"""Counts and reports over the identity graph (the edge table).

The neighbour count of an identifier is its number of edge rows as source: exact repeats,
repeated links and rows with NULL neighbours all count, and identifiers are grouped by their
raw value and raw type. Every count here is a hash aggregate with a map-side partial
aggregate, so a hub that holds a large share of all rows is reduced to one row per map
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idsift.functions.identifiers import normalize_id
from idsift.types import DEVICE_TYPES

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def edges_of_type(edges: DataFrame, id_type: str) -> DataFrame:
    """Edge rows whose source type equals ``id_type`` exactly (case and spaces matter)."""
    return edges.where(F.col("id_type") == F.lit(id_type))


def count_neighbours(edges: DataFrame, id_type: str) -> DataFrame:
    """The neighbours table of one type: edge rows per raw source id (NULL id is one group)."""
    return (
        edges_of_type(edges, id_type)
        .groupBy("id", "id_type")
        .agg(F.count(F.lit(1)).alias("neighbours_number"))
    )


def count_neighbours_of_types(edges: DataFrame, id_types: list[str] | tuple[str, ...]) -> DataFrame:
    """:func:`count_neighbours` for several types in one pass over the edges."""
    return (
        edges.where(F.col("id_type").isin(*id_types))
        .groupBy("id", "id_type")
        .agg(F.count(F.lit(1)).alias("neighbours_number"))
    )


def link_counts(edges: DataFrame) -> DataFrame:
    """Edge rows per raw (id, id_type) over all types; NULL in either is its own value."""
    return edges.groupBy("id", "id_type").agg(F.count(F.lit(1)).alias("neighbours_number"))


def distinct_neighbour_counts(edges: DataFrame, id_type: str) -> DataFrame:
    """Distinct exact (neighbour_id, neighbour_id_type) pairs per source, NULL neighbour_id
    not counted; every source of :func:`count_neighbours` gets a row (0 if all are NULL)."""
    pair = F.when(
        F.col("neighbour_id").isNotNull(), F.struct("neighbour_id", "neighbour_id_type")
    )
    return (
        edges_of_type(edges, id_type)
        .groupBy("id", "id_type")
        .agg(F.count_distinct(pair).alias("distinct_neighbours"))
    )


def duplicate_edge_report(edges: DataFrame, id_type: str) -> DataFrame:
    """Per source: rows, distinct whole rows and distinct links (NULLs equal to each other)."""
    link = ["id", "id_type", "neighbour_id", "neighbour_id_type"]
    rows = edges_of_type(edges, id_type).groupBy(*edges.columns).agg(F.count(F.lit(1)).alias("_rows"))
    links = rows.groupBy(*link).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return links.groupBy("id", "id_type").agg(
        F.sum("_rows").alias("rows"), F.sum("_distinct").alias("distinct_rows"), F.count(F.lit(1)).alias("distinct_links")
    )


def case_variant_device_ids(edges: DataFrame) -> DataFrame:
    """Device ids held under more than one spelling of case, grouped by the upper-cased id."""
    return (
        edges.where(F.col("id").isNotNull() & F.col("id_type").isin(*DEVICE_TYPES))
        .groupBy("id_type", F.upper("id").alias("normalized"))
        .agg(F.count_distinct("id").alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("variants") >= 2)
    )


def normalized_neighbour_counts(edges: DataFrame, id_type: str) -> DataFrame:
    """Edge rows per normalised id of one type, so case variants of a device id count together."""
    return (
        edges_of_type(edges, id_type)
        .where(F.col("id").isNotNull())
        .groupBy(normalize_id("id", "id_type").alias("normalized"), "id_type")
        .agg(F.count(F.lit(1)).alias("neighbours_number"))
    )


def neighbour_only_ids(edges: DataFrame) -> DataFrame:
    """Exact (neighbour_id, neighbour_id_type) pairs that never occur as a source pair.

    Neighbours are aggregated to one row per pair before the anti join, so hub neighbours
    do not skew it.
    """
    neighbours = (
        edges.where(F.col("neighbour_id").isNotNull() & F.col("neighbour_id_type").isNotNull())
        .groupBy("neighbour_id", "neighbour_id_type")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    sources = (
        edges.where(F.col("id").isNotNull() & F.col("id_type").isNotNull())
        .select(F.col("id").alias("neighbour_id"), F.col("id_type").alias("neighbour_id_type"))
        .distinct()
    )
    return neighbours.join(sources, ["neighbour_id", "neighbour_id_type"], "left_anti")


def neighbour_type_mix(edges: DataFrame, id_type: str) -> DataFrame:
    """Links per (source id, neighbour type) for one source type."""
    return (
        edges_of_type(edges, id_type)
        .groupBy("id", "id_type", "neighbour_id_type")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def top_hubs(edges: DataFrame, id_type: str, k: int = 100) -> DataFrame:
    """The ``k`` most-linked non-NULL source ids of one type, ranked 1..k (ties by id).

    The limit is a bounded top-k: each task keeps its best ``k`` rows before the merge.
    """
    counts = count_neighbours(edges, id_type).where(F.col("id").isNotNull())
    order = [F.col("neighbours_number").desc(), F.col("id").asc()]
    top = counts.orderBy(*order).limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "id",
        "id_type",
        "neighbours_number",
    )


def id_type_summary(edges: DataFrame) -> DataFrame:
    """Per raw type value: rows, distinct non-NULL ids, NULL neighbours and NULL ids."""
    return edges.groupBy("id_type").agg(
        F.count(F.lit(1)).alias("edge_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("neighbour_id").isNull()).alias("null_neighbours"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
    )


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def late_edges_report(edges: DataFrame) -> DataFrame:
    """Per observed UTC day: rows, rows a day or more late, rows from clocks ahead, worst delay."""
    delay = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("observed_at"))
    return edges.groupBy(utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay >= F.lit(_MICROS_PER_DAY)).alias("late_rows"),
        F.count_if(F.col("observed_at") > F.col("ingested_at")).alias("ahead_rows"),
        (F.max(delay) / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def link_variance(edges: DataFrame) -> DataFrame:
    """How unevenly each source spreads its rows over distinct neighbours.

    With ``v`` the rows per distinct (neighbour_id, neighbour_id_type) pair and ``N`` the
    source's rows: ``sum(v^3)/N - (sum(v^2)/N)^2``. The first aggregate is keyed by the
    neighbour as well, so a hub source is spread over many tasks.
    """
    per_link = (
        edges.where(F.col("id").isNotNull())
        .groupBy("id", "id_type", "neighbour_id", "neighbour_id_type")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    return variance_of_counts(per_link)


def variance_of_counts(per_link: DataFrame) -> DataFrame:
    """Self-weighted variance per source of links counted in ``v``.

    It is the variance of ``v`` in which each link weighs ``v``. Links of equal ``v`` are put
    together first, which leaves few rows per source. Distances are taken from the source's
    smallest ``v`` and then from their mean, so nothing large cancels, whatever the counts, and
    equal counts give exactly 0.
    """
    source = Window.partitionBy("id", "id_type")
    weight = F.col("v").cast("double") * F.col("links_of_v")
    from_least = (F.col("v") - F.min("v").over(source)).cast("double")
    return (
        per_link.groupBy("id", "id_type", "v")
        .agg(F.count(F.lit(1)).alias("links_of_v"))
        .withColumns({"__w": weight, "__d": from_least})
        .withColumn("__mean", F.sum(F.col("__w") * F.col("__d")).over(source) / F.sum("__w").over(source))
        .groupBy("id", "id_type")
        .agg(
            F.sum(F.col("v") * F.col("links_of_v")).alias("links"),
            (F.sum(F.col("__w") * F.pow(F.col("__d") - F.col("__mean"), 2)) / F.sum("__w")).alias("link_variance"),
        )
    )


def neighbour_in_degree(edges: DataFrame) -> DataFrame:
    """Inbound side of the graph: per exact (neighbour_id, neighbour_id_type), neither NULL,
    the rows linking to it and its distinct non-NULL source ids.

    The scoring run only counts outbound rows; hub neighbours show up here.
    """
    return (
        edges.where(F.col("neighbour_id").isNotNull() & F.col("neighbour_id_type").isNotNull())
        .groupBy("neighbour_id", "neighbour_id_type")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.count_distinct(F.when(F.col("id").isNotNull(), F.struct("id", "id_type"))).alias("sources"),
        )
    )
