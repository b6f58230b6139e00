"""Validation of identifiers and quarantine of unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idsift.functions.identifiers import device_id_match, email_match, id_family, invalid_reason
from idsift.operators.lookup import unique_requests
from idsift.types import ALL_TYPES


def id_families(requests: DataFrame) -> DataFrame:
    """Each distinct request labelled device, human or unknown by its exact type."""
    return unique_requests(requests, ["request_id", "id_type"]).select(
        "request_id", "id_type", id_family("id_type").alias("family")
    )


def device_id_matches(values: DataFrame) -> DataFrame:
    """Distinct non-NULL raw ids and whether they start with an upper-case advertising-id UUID."""
    ids = values.where(F.col("id").isNotNull()).select("id").distinct()
    return ids.select("id", device_id_match("id").alias("is_device_id"))


def email_matches(values: DataFrame) -> DataFrame:
    """Distinct non-NULL raw ids and whether they start with an email shape."""
    ids = values.where(F.col("id").isNotNull()).select("id").distinct()
    return ids.select("id", email_match("id").alias("is_email"))


def validate_ids(ids: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct non-NULL (id, id_type) pairs with ``is_valid`` and the failure ``reason``.

    With ``strict``, the job fails on the first invalid identifier instead.
    """
    pairs = ids.where(F.col("id").isNotNull() & F.col("id_type").isNotNull()).select("id", "id_type").distinct()
    reason = invalid_reason("id", "id_type")
    if strict:
        failure = F.raise_error(F.concat(F.lit("invalid identifier ("), reason, F.lit("): "), F.col("id")))
        reason = F.when(reason.isNull(), reason).otherwise(failure.cast("string"))
    return pairs.select("id", "id_type", reason.isNull().alias("is_valid"), reason.alias("reason"))


def request_reason() -> F.Column:
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("id_type").isNull(), F.lit("null_id_type"))
        .otherwise(invalid_reason("id", "id_type"))
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Requests once each (retries collapse) with ``is_valid`` and ``reason``."""
    reason = request_reason()
    return unique_requests(requests).select(
        "request_id",
        "id",
        "id_type",
        "channel",
        "requested_at",
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
    )


def edge_reason() -> F.Column:
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("id_type").isNull(), F.lit("null_id_type"))
    )


def check_edges(edges: DataFrame) -> DataFrame:
    """Every edge row with the reason it is unusable (NULL for usable rows)."""
    return edges.withColumn("reason", edge_reason())


def invalid_id_rates(edges: DataFrame) -> DataFrame:
    """Per known type: distinct source pairs, how many fail validation, and the share."""
    pairs = (
        edges.where(F.col("id").isNotNull() & F.col("id_type").isin(*ALL_TYPES))
        .select("id", "id_type")
        .distinct()
    )
    return (
        pairs.groupBy("id_type")
        .agg(
            F.count(F.lit(1)).alias("ids"),
            F.count_if(invalid_reason("id", "id_type").isNotNull()).alias("invalid"),
        )
        .withColumn("share", F.col("invalid") / F.col("ids"))
    )


def request_coverage(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """Per channel: distinct requests and how many of their (id, id_type) are graph sources."""
    sources = (
        edges.where(F.col("id").isNotNull() & F.col("id_type").isNotNull())
        .select("id", "id_type")
        .distinct()
        .withColumn("__known", F.lit(True))
    )
    reqs = unique_requests(requests, ["request_id", "id", "id_type", "channel"])
    joined = reqs.join(sources, ["id", "id_type"], "left")
    return (
        joined.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("__known")).alias("known"))
        .withColumn("share", F.col("known") / F.col("requests"))
    )
