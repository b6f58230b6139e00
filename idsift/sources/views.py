"""Query the edge and neighbours tables by name with Spark SQL and bound parameters.

Values are passed as named parameters (``:id_type``), never pasted into the SQL text, so a
quote or any other character in an identifier cannot change the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDGES_VIEW = "edges"
NEIGHBOURS_VIEW = "neighbours"

# Edge rows per raw source id of one type (the neighbours table).
NEIGHBOUR_COUNT_SQL = (
    "SELECT id, id_type, count(*) AS neighbours_number FROM edges "
    "WHERE id_type = :id_type GROUP BY id, id_type"
)
# The stored count of one identifier; the largest when the key repeats.
NEIGHBOUR_LOOKUP_SQL = (
    "SELECT max(neighbours_number) AS neighbours_number FROM neighbours "
    "WHERE id = :id AND id_type = :id_type GROUP BY id, id_type"
)
# Stored against counted links of every id of one type.
COUNT_AUDIT_SQL = """
WITH stored AS (
  SELECT id, max(neighbours_number) AS stored FROM neighbours WHERE id_type = :id_type AND id IS NOT NULL GROUP BY id
), counted AS (
  SELECT id, count(*) AS counted FROM edges WHERE id_type = :id_type AND id IS NOT NULL GROUP BY id
)
SELECT id, :id_type AS id_type, stored, coalesce(counted, 0L) AS counted, coalesce(stored = coalesce(counted, 0L), false) AS agrees
FROM stored FULL JOIN counted USING (id)
"""


def register_views(spark: SparkSession, edges: DataFrame | None = None, neighbours: DataFrame | None = None) -> None:
    """Register the given tables as temporary views named ``edges`` and ``neighbours``."""
    if edges is not None:
        edges.createOrReplaceTempView(EDGES_VIEW)
    if neighbours is not None:
        neighbours.createOrReplaceTempView(NEIGHBOURS_VIEW)


def neighbour_counts_sql(spark: SparkSession, id_type: str) -> DataFrame:
    """The neighbours table of one type from the ``edges`` view."""
    return spark.sql(NEIGHBOUR_COUNT_SQL, args={"id_type": id_type})


def lookup_neighbours_sql(spark: SparkSession, value: str, id_type: str) -> DataFrame:
    """The stored count of one identifier from the ``neighbours`` view (no row if absent)."""
    return spark.sql(NEIGHBOUR_LOOKUP_SQL, args={"id": value, "id_type": id_type})


def audit_counts_sql(spark: SparkSession, id_type: str) -> DataFrame:
    """Where stored counts of one type disagree with the graph, from both views."""
    return spark.sql(COUNT_AUDIT_SQL, args={"id_type": id_type})
