"""Every job with an exact definition equals its DuckDB statement over the test tables."""

import pytest

from idsift.jobs import graph, identifiers, scoring
from idsift.jobs.expected_sql import EXPECTED_SQL
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

JOBS = {
    "feature_frequency": identifiers.feature_frequency,
    "feature_alternating": identifiers.feature_alternating,
    "feature_periodicity": identifiers.feature_periodicity,
    "feature_repetitions": identifiers.feature_repetitions,
    "weighted_variance": graph.weighted_variance,
    "id_properties": scoring.id_properties,
    "capped_properties": scoring.capped_properties,
    "profile_ids": identifiers.profile_ids,
    "feature_vector": scoring.feature_vector,
    "feature_summary": scoring.feature_summary,
    "edges_of_type": graph.edges_of_type,
    "id_family": identifiers.id_family,
    "match_device_ids": identifiers.match_device_ids,
    "match_emails": identifiers.match_emails,
    "validate_ids": identifiers.validate_ids,
    "tag_ids": identifiers.tag_ids,
    "lookup_neighbours": identifiers.lookup_neighbours,
    "attach_neighbours": identifiers.attach_neighbours,
    "normalize_ids": identifiers.normalize_ids,
    "clear_ids": identifiers.clear_ids,
    "load_edges": identifiers.load_edges,
    "load_neighbour_counts": identifiers.load_neighbour_counts,
    "quarantine_bad_edges": graph.quarantine_bad_edges,
    "refresh_neighbour_counts": graph.refresh_neighbour_counts,
    "incremental_neighbour_counts": graph.incremental_neighbour_counts,
    "id_type_summary": graph.id_type_summary,
    "quarantine_invalid_requests": graph.quarantine_invalid_requests,
    "late_edges_report": graph.late_edges_report,
    "export_neighbours_csv": graph.export_neighbours_csv,
    "build_neighbour_counts": graph.build_neighbour_counts,
    "link_counts_all_types": graph.link_counts_all_types,
    "build_properties": scoring.build_properties,
    "latest_review_labels": scoring.latest_review_labels,
    "duplicate_edge_report": graph.duplicate_edge_report,
    "distinct_neighbour_counts": graph.distinct_neighbour_counts,
    "case_variant_device_ids": graph.case_variant_device_ids,
    "normalized_neighbour_counts": graph.normalized_neighbour_counts,
    "neighbour_only_ids": graph.neighbour_only_ids,
    "top_hubs": graph.top_hubs,
    "invalid_id_rates": graph.invalid_id_rates,
    "request_coverage": graph.request_coverage,
    "neighbour_type_mix": graph.neighbour_type_mix,
    "neighbour_in_degree": graph.neighbour_in_degree,
    "normalized_properties": scoring.normalized_properties,
    "feature_drift": scoring.feature_drift,
    "request_velocity": identifiers.request_velocity,
    "identity_groups": graph.identity_groups,
}


def test_every_statement_has_a_job():
    assert set(EXPECTED_SQL) == set(JOBS)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_equals_sql(spark, name, scale):
    tables_dir = data_dir(scale)
    df = JOBS[name](spark, tables_dir)
    cols, expected = duckdb_rows(EXPECTED_SQL[name], tables_dir)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, f"{name} at {scale}")
