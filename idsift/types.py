"""Identifier types and table schemas of the identity graph."""

from __future__ import annotations

from pyspark.sql import types as T

# Identifier type names; device ids are advertising ids, human ids are typed by people.
EMAIL = "email"
LOGIN = "login"
IDFA = "idfa"
GAID = "gaid"
DEVICE_TYPES = (IDFA, GAID)
HUMAN_TYPES = (EMAIL, LOGIN)
ALL_TYPES = (LOGIN, EMAIL, IDFA, GAID)

# Model features, in the order the outlier model consumes them.
FEATURES = ("frequency", "alternating", "periodicity", "repetitions", "neighbours")
SPELLING_FEATURES = FEATURES[:4]

EDGE_COLUMNS = ("id", "id_type", "neighbour_id", "neighbour_id_type")

EDGES_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EDGE_COLUMNS])

NEIGHBOURS_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("id_type", T.StringType(), True),
        T.StructField("neighbours_number", T.StringType(), True),
    ]
)

NEIGHBOURS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("id_type", T.StringType(), True),
        T.StructField("neighbours_number", T.LongType(), True),
    ]
)

PROPERTIES_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType(), True), T.StructField("id_type", T.StringType(), True)]
    + [T.StructField(f, T.DoubleType(), True) for f in FEATURES]
)

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("id_type", T.StringType(), True),
        T.StructField("anomaly_proba", T.DoubleType(), True),
    ]
)
