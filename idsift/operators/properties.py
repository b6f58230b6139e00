"""The properties table: four spelling features of the cleared id plus the link count.

Features are computed once per distinct identifier, after counting, never per edge row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idsift.functions.counts import parse_decimal
from idsift.functions.identifiers import clear_id, normalize_id
from idsift.functions.spelling import with_spelling_features
from idsift.operators.graph import count_neighbours, count_neighbours_of_types, normalized_neighbour_counts
from idsift.operators.lookup import attach_neighbours, unique_requests
from idsift.types import ALL_TYPES, FEATURES, SPELLING_FEATURES

PROPERTY_COLUMNS = ("id", "id_type") + FEATURES


def properties_from_neighbours(neighbours: DataFrame, max_length: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Neighbours table ``(id, id_type, neighbours_number)`` to the properties table, with the columns in ``keep``.

    With ``max_length``, ids whose cleared form is longer get NULL spelling features.
    """
    staged = neighbours.withColumn("__cleared", clear_id("id", "id_type"))
    feats = with_spelling_features(staged, "__cleared", max_length=max_length)
    return feats.select(
        "id",
        "id_type",
        *SPELLING_FEATURES,
        F.col("neighbours_number").cast("double").alias("neighbours"),
        *keep,
    )


def id_properties(edges: DataFrame, id_type: str, max_length: int | None = None) -> DataFrame:
    """Properties of one type straight from the edges (count, then features per id)."""
    return properties_from_neighbours(count_neighbours(edges, id_type), max_length=max_length)


def properties_of_types(
    edges: DataFrame, id_types: tuple[str, ...] = ALL_TYPES, max_length: int | None = None
) -> DataFrame:
    """:func:`id_properties` for several types in one pass over the edges."""
    return properties_from_neighbours(count_neighbours_of_types(edges, id_types), max_length)


def properties_from_counts_text(counts: DataFrame) -> DataFrame:
    """A precomputed neighbours table with text counts to properties, row for row.

    The count is read as a decimal number (``'1e2'`` is 100, ``'NaN'`` is NaN, junk is NULL).
    """
    staged = counts.select(
        "id",
        "id_type",
        parse_decimal(F.col("neighbours_number").cast("string")).alias("neighbours"),
        clear_id("id", "id_type").alias("__cleared"),
    )
    feats = with_spelling_features(staged, "__cleared")
    return feats.select(*PROPERTY_COLUMNS)


PROFILE_COLUMNS = ("request_id", "id", "id_type", "normalized", "cleared", *SPELLING_FEATURES, "neighbours_number")


def id_profiles(requests: DataFrame, counts: DataFrame | None) -> DataFrame:
    """Forms, features and stored count of each identifier in ``requests``, computed once for each."""
    ids = requests.select("id", "id_type").distinct()
    staged = ids.withColumns({"normalized": normalize_id("id", "id_type"), "cleared": clear_id("id", "id_type")})
    return attach_neighbours(with_spelling_features(staged, "cleared"), counts)


def with_link_features(ids: DataFrame, neighbours: DataFrame) -> DataFrame:
    """``id`` and ``id_type`` with spelling features and the link count in ``neighbours`` (0 if none)."""
    joined = ids.join(neighbours.select("id", "id_type", "neighbours_number"), ["id", "id_type"], "left")
    staged = joined.withColumns(
        {"neighbours": F.coalesce(F.col("neighbours_number"), F.lit(0)).cast("long"), "__cleared": clear_id("id", "id_type")}
    )
    return with_spelling_features(staged, "__cleared").select("id", "id_type", *SPELLING_FEATURES, "neighbours")


def attach_to_requests(requests: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values``, one row per (id, id_type), onto every request; a NULL matches a NULL."""
    values = values.withColumnsRenamed({"id": "_id", "id_type": "_type"})
    same = requests["id"].eqNullSafe(values["_id"]) & requests["id_type"].eqNullSafe(values["_type"])
    return requests.join(values, same, "left").drop("_id", "_type")


def profile_ids(requests: DataFrame, counts: DataFrame | None, with_features: bool = True) -> DataFrame:
    """Each distinct request with its normalised and cleared id, features and stored count.

    With ``with_features=False`` the four features and the count are NULL.
    """
    reqs = unique_requests(requests, ["request_id", "id", "id_type"])
    if not with_features:
        nulls = {f: F.lit(None).cast("double") for f in SPELLING_FEATURES} | {"neighbours_number": F.lit(None).cast("long")}
        forms = {"normalized": normalize_id("id", "id_type"), "cleared": clear_id("id", "id_type")}
        return reqs.withColumns(forms | nulls).select(*PROFILE_COLUMNS)
    return attach_to_requests(reqs, id_profiles(reqs, counts)).select(*PROFILE_COLUMNS)


def feature_vector(properties: DataFrame) -> DataFrame:
    """The five model features as one ordered array; NULL when any is NULL."""
    any_null = F.lit(False)
    for f in FEATURES:
        any_null = any_null | F.col(f).isNull()
    return properties.select(
        "id",
        "id_type",
        F.when(~any_null, F.array(*[F.col(f).cast("double") for f in FEATURES])).alias("features"),
    )


def feature_summary(properties: DataFrame) -> DataFrame:
    """Rows, mean, min and max of each feature per type, over non-NULL values."""
    stacked = properties.select(
        "id_type",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                    for f in FEATURES
                ]
            )
        ).alias("kv"),
    ).select("id_type", "kv.feature", "kv.value")
    return (
        stacked.where(F.col("value").isNotNull())
        .groupBy("id_type", "feature")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("value").alias("mean"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def normalized_properties(edges: DataFrame, id_type: str, max_length: int | None = None) -> DataFrame:
    """Properties keyed by the normalised id, so the case variants of a device id get one row.

    Rows of ``id_type`` with a non-NULL id are counted per normalised id; spelling features are
    measured on the cleared form of the normalised id.
    """
    counts = normalized_neighbour_counts(edges, id_type)
    staged = counts.withColumn("__cleared", clear_id("normalized", "id_type"))
    feats = with_spelling_features(staged, "__cleared", max_length=max_length)
    return feats.select(
        "normalized",
        "id_type",
        *SPELLING_FEATURES,
        F.col("neighbours_number").cast("double").alias("neighbours"),
    )


def feature_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per type and feature: rows and mean in two properties tables, and the change of mean.

    Typically ``before`` is built from the edges that had arrived by some cutoff and ``after``
    from all edges, to see how the model's inputs move as the graph grows.
    """
    b = feature_summary(before).select(
        "id_type", "feature", F.col("rows").alias("rows_before"), F.col("mean").alias("mean_before")
    )
    a = feature_summary(after).select(
        "id_type", "feature", F.col("rows").alias("rows_after"), F.col("mean").alias("mean_after")
    )
    both = b.join(a, ["id_type", "feature"], "full_outer")
    return both.select(
        "id_type",
        "feature",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        "mean_before",
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        "mean_after",
        (F.col("mean_after") - F.col("mean_before")).alias("mean_change"),
    )
