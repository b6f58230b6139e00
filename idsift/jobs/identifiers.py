"""Jobs about single identifiers: forms, features, validation and stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.functions.identifiers import clear_id, normalize_id, tag_id
from idsift.functions.spelling import with_spelling_features
from idsift.jobs import tables
from idsift.operators import lookup, properties, validation
from idsift.operators import requests as requests_ops
from idsift.operators.lookup import parsed_counts
from idsift.sources import views
from idsift.sources.tables import edges_by_position, neighbours_from_text


def _sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (id, id_type) source pairs with a non-NULL id."""
    e = tables.edges(spark, tables_dir)
    return e.where(F.col("id").isNotNull()).select("id", "id_type").distinct()


def _feature(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    src = _sources(spark, tables_dir).withColumn("cleared", clear_id("id", "id_type"))
    return with_spelling_features(src, "cleared", features=[name]).select("id", "id_type", "cleared", name)


def feature_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unevenly each source id's cleared form uses its characters."""
    return _feature(spark, tables_dir, "frequency")


def feature_alternating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix of rises and falls between adjacent characters of each cleared source id."""
    return _feature(spark, tables_dir, "alternating")


def feature_periodicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters of each cleared source id recurring at a fixed stride."""
    return _feature(spark, tables_dir, "periodicity")


def feature_repetitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated substrings, overlaps included, of each cleared source id."""
    return _feature(spark, tables_dir, "repetitions")


def normalize_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source id with its normalised form (device ids upper-cased)."""
    return _sources(spark, tables_dir).select("id", "id_type", normalize_id("id", "id_type").alias("normalized"))


def clear_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source id with its cleared form, the text spelling features are measured on."""
    return _sources(spark, tables_dir).select("id", "id_type", clear_id("id", "id_type").alias("cleared"))


def tag_ids(spark: SparkSession, tables_dir: str, label: str = "login") -> DataFrame:
    """Every edge row's raw source id followed by a space and ``label``."""
    return tables.edges(spark, tables_dir).select(tag_id("id", label).alias("tagged_id"))


def id_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request labelled device, human or unknown by its exact type."""
    return validation.id_families(tables.requests(spark, tables_dir))


def match_device_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which submitted values start with an upper-case advertising-id UUID."""
    return validation.device_id_matches(tables.requests(spark, tables_dir))


def match_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which submitted values start with an email-address shape."""
    return validation.email_matches(tables.requests(spark, tables_dir))


def validate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submitted (id, id_type) checked against its type's rule, with a reason."""
    return validation.validate_ids(tables.requests(spark, tables_dir))


def load_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table as four strings bound by position, values unchanged."""
    return edges_by_position(tables.edges(spark, tables_dir))


def load_neighbour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored neighbours table with its text counts read as integers (NULL if bad)."""
    return neighbours_from_text(tables.counts(spark, tables_dir))


def lookup_neighbours(
    spark: SparkSession, tables_dir: str, value: str = "00000000-0000-0000-0000-000000000000", id_type: str = "idfa"
) -> DataFrame:
    """The stored count of one identifier; no row when it is absent."""
    return lookup.lookup_neighbours(tables.counts(spark, tables_dir), value, id_type)


def attach_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request with the stored count of its exact (id, id_type)."""
    reqs = lookup.unique_requests(tables.requests(spark, tables_dir), ["request_id", "id", "id_type"])
    joined = lookup.attach_neighbours(reqs, tables.counts(spark, tables_dir))
    return joined.select("request_id", "id", "id_type", "neighbours_number")


def request_velocity(spark: SparkSession, tables_dir: str, burst: int = 5) -> DataFrame:
    """Distinct requests per identifier, channel and UTC hour, with bursts marked."""
    return requests_ops.request_velocity(tables.requests(spark, tables_dir), burst)


def profile_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request with normalised and cleared forms, features and stored count."""
    return properties.profile_ids(tables.requests(spark, tables_dir), tables.counts(spark, tables_dir))


def audit_neighbour_counts(spark: SparkSession, tables_dir: str, id_type: str = "login") -> DataFrame:
    """Stored and counted links of every id of one type, and whether they agree."""
    views.register_views(spark, tables.edges(spark, tables_dir), parsed_counts(tables.counts(spark, tables_dir)))
    return views.audit_counts_sql(spark, id_type)
