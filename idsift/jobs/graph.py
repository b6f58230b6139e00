"""Jobs over the identity graph: counts, reports, quarantine, merges and exports."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.jobs import tables
from idsift.operators import graph, groups, lookup, network, similar, sketches, validation
from idsift.operators.reviews import latest_review_labels
from idsift.plans import maintenance
from idsift.session import new_run_dir
from idsift.types import ALL_TYPES, NEIGHBOURS_SCHEMA

_log = logging.getLogger("idsift")


def edges_of_type(spark: SparkSession, tables_dir: str, id_type: str = "login") -> DataFrame:
    """Edge rows whose source type equals ``id_type`` exactly, all six columns."""
    return graph.edges_of_type(tables.edges(spark, tables_dir), id_type)


def build_neighbour_counts(
    spark: SparkSession,
    tables_dir: str,
    id_type: str = "login",
    output_dir: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Count edge rows per source id of one type and write ``neighbours_number_<type>``.

    ``mode`` is a Spark save mode: by default an existing output is refused; ``'overwrite'``
    replaces it.
    """
    out = output_dir or new_run_dir(spark, "neighbours")
    path = f"{out}/neighbours_number_{id_type}"
    graph.count_neighbours(tables.edges(spark, tables_dir), id_type).write.mode(mode).parquet(path)
    return spark.read.schema(NEIGHBOURS_SCHEMA).parquet(path)


def link_counts_all_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows per raw (id, id_type) across all types in one pass."""
    return graph.link_counts(tables.edges(spark, tables_dir))


def id_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct sources, NULL neighbours and NULL ids per raw type value."""
    return graph.id_type_summary(tables.edges(spark, tables_dir))


def late_edges_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late edge rows arrive, per observed UTC day."""
    return graph.late_edges_report(tables.edges(spark, tables_dir))


def duplicate_edge_report(spark: SparkSession, tables_dir: str, id_type: str = "login") -> DataFrame:
    """Per source: rows, distinct rows and distinct links."""
    return graph.duplicate_edge_report(tables.edges(spark, tables_dir), id_type)


def distinct_neighbour_counts(spark: SparkSession, tables_dir: str, id_type: str = "login") -> DataFrame:
    """Distinct non-NULL neighbours per source of one type."""
    return graph.distinct_neighbour_counts(tables.edges(spark, tables_dir), id_type)


def case_variant_device_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device ids present under more than one spelling of case."""
    return graph.case_variant_device_ids(tables.edges(spark, tables_dir))


def normalized_neighbour_counts(spark: SparkSession, tables_dir: str, id_type: str = "idfa") -> DataFrame:
    """Edge rows per normalised id of one type (case variants counted together)."""
    return graph.normalized_neighbour_counts(tables.edges(spark, tables_dir), id_type)


def neighbour_only_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers seen only as neighbours, with how many rows link to them."""
    return graph.neighbour_only_ids(tables.edges(spark, tables_dir))


def neighbour_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct sources linking to each identifier seen as a neighbour."""
    return graph.neighbour_in_degree(tables.edges(spark, tables_dir))


def neighbour_type_mix(spark: SparkSession, tables_dir: str, id_type: str = "login") -> DataFrame:
    """Links per source id broken down by the neighbour's type."""
    return graph.neighbour_type_mix(tables.edges(spark, tables_dir), id_type)


def identity_groups(spark: SparkSession, tables_dir: str, max_links: int = 20) -> DataFrame:
    """Identifiers tied together by links seen on two or more days, hubs left out."""
    return groups.identity_groups(tables.edges(spark, tables_dir), max_links)


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly interlinked the cluster around each identifier is, to find device farms."""
    return network.core_numbers(tables.edges(spark, tables_dir))


def abuse_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely links tie each identifier to those that reviewers found abusive."""
    labels = latest_review_labels(tables.reviews(spark, tables_dir))
    return network.abuse_spread(tables.edges(spark, tables_dir), labels)


def shared_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many identifiers each two linked ones share, to tell firm links from chance ones."""
    return network.shared_neighbours(tables.edges(spark, tables_dir))


def similar_ids(spark: SparkSession, tables_dir: str, id_type: str = "login") -> DataFrame:
    """Pairs of ids a single edit apart, such as mistyped or serially made ones."""
    return similar.similar_ids(tables.edges(spark, tables_dir), id_type)


def top_hubs(spark: SparkSession, tables_dir: str, id_type: str = "idfa", k: int = 100) -> DataFrame:
    """The ``k`` most-linked source ids of one type, ranked."""
    return graph.top_hubs(tables.edges(spark, tables_dir), id_type, k)


def weighted_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly each source spreads its rows over its distinct neighbours."""
    return graph.link_variance(tables.edges(spark, tables_dir))


def invalid_id_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct source ids failing validation, per known type."""
    return validation.invalid_id_rates(tables.edges(spark, tables_dir))


def request_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request channel, how many submitted ids the graph already holds as sources."""
    return validation.request_coverage(tables.requests(spark, tables_dir), tables.edges(spark, tables_dir))


def quarantine_bad_edges(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split edges into a clean table and a quarantine table (NULL id or type, with reason).

    Both tables are written in one pass; the quarantined rows are returned.
    """
    out = output_dir or new_run_dir(spark, "edge-quarantine")
    checked = validation.check_edges(tables.edges(spark, tables_dir))
    good, bad = maintenance.split_by_status(checked, F.col("reason").isNull(), f"{out}/checked_edges")
    kept, held = good.count(), bad.count()
    _log.info("edges checked into %s: %d usable, %d quarantined", out, kept, held)
    return bad


def quarantine_invalid_requests(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Requests once each with validity and reason; valid and invalid rows written apart."""
    out = output_dir or new_run_dir(spark, "request-quarantine")
    checked = validation.check_requests(tables.requests(spark, tables_dir))
    good, bad = maintenance.split_by_status(checked, F.col("is_valid"), f"{out}/checked_requests")
    return good.unionByName(bad)


def refresh_neighbour_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Upsert fresh edge counts into the stored neighbours snapshot (fresh counts win)."""
    out = output_dir or new_run_dir(spark, "refreshed-neighbours")
    merged = lookup.refresh_neighbour_counts(tables.edges(spark, tables_dir), tables.counts(spark, tables_dir))
    path = f"{out}/refreshed-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def arrival_cutoffs(edges: DataFrame, batches: int) -> list[datetime]:
    """``batches`` evenly spaced arrival cutoffs, the last at the latest ``ingested_at``."""
    row = edges.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    if row is None or row["hi"] is None:
        return []
    lo, hi = row["lo"], row["hi"]
    step = (hi - lo) / batches
    return [lo + step * (k + 1) for k in range(batches - 1)] + [hi]


def incremental_neighbour_counts(
    spark: SparkSession,
    tables_dir: str,
    id_type: str = "login",
    cutoffs: list[datetime] | None = None,
    batches: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """Keep one type's neighbours table current by merging arrival batches into it."""
    e = tables.edges(spark, tables_dir)
    cuts = cutoffs if cutoffs is not None else arrival_cutoffs(e, batches)
    out = output_dir or new_run_dir(spark, "incremental-neighbours")
    return maintenance.incremental_neighbour_counts(e, f"{out}/neighbours", id_type, cuts)


def export_neighbours_csv(
    spark: SparkSession,
    tables_dir: str,
    id_type: str = "login",
    output_dir: str | None = None,
    header: bool = False,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write one type's neighbours table as CSV and return what reads back."""
    out = output_dir or new_run_dir(spark, "neighbours-csv")
    counts = graph.count_neighbours(tables.edges(spark, tables_dir), id_type)
    return maintenance.export_neighbours_csv(counts, f"{out}/neighbours_number_{id_type}.csv", header, mode)


def approx_distinct_neighbours(spark: SparkSession, tables_dir: str, id_type: str = "login") -> DataFrame:
    """HyperLogLog estimate of each source's distinct neighbours."""
    return sketches.approx_distinct_neighbours(tables.edges(spark, tables_dir), id_type)


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles 0.5 to 0.999 of the link count per known type, bounded rank error."""
    return sketches.approx_count_quantiles(tables.edges(spark, tables_dir), ALL_TYPES)


def approx_top_hubs(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sources holding at least ``min_share`` of all rows, from mergeable summaries."""
    return sketches.approx_top_hubs(tables.edges(spark, tables_dir), min_share)
