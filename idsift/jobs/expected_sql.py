"""DuckDB SQL stating what each job with an exact definition returns.

The tests run these statements over the same tables (registered as views under their
names) and compare them with the Spark jobs. They are written from the definitions, by
brute force where that is clearer (every substring, every stride), and share no code with
the jobs.
"""

WS = "[ \\t\\n\\r\\f\\v]*"


def _cleared(i: str = "id", t: str = "id_type") -> str:
    return (
        f"CASE WHEN {t} IN ('email', 'login') THEN split_part({i}, '@', 1) "
        f"WHEN {t} IN ('idfa', 'gaid') THEN replace(upper({i}), '-', '') ELSE {i} END"
    )


def _normalized(i: str = "id", t: str = "id_type") -> str:
    return f"CASE WHEN {t} IN ('idfa', 'gaid') THEN upper({i}) ELSE {i} END"


def _count_text(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^{WS}[+-]?[0-9]+{WS}$') "
        f"THEN TRY_CAST(regexp_replace({c}, '^{WS}|{WS}$', '', 'g') AS BIGINT) END"
    )


def _decimal_text(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^{WS}[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{WS}$') "
        f"THEN TRY_CAST(regexp_replace({c}, '^{WS}|{WS}$', '', 'g') AS DOUBLE) "
        f"WHEN regexp_matches({c}, '^{WS}(?i:nan){WS}$') THEN 'NaN'::DOUBLE END"
    )


def _features(base: str) -> str:
    """Wrap a query with a ``cleared`` column; adds n, codes and the four features."""
    return f"""
WITH __base AS ({base}),
__f0 AS (
  SELECT *, length(cleared) AS __n,
         list_transform(generate_series(1, length(cleared)), lambda i: unicode(substring(cleared, i, 1))) AS __codes
  FROM __base
),
__f1 AS (
  SELECT *, list_transform(list_distinct(__codes), lambda d: len(list_filter(__codes, lambda x: x = d)))::BIGINT[] AS __cnts
  FROM __f0
)
SELECT *,
  CASE WHEN cleared IS NULL THEN NULL WHEN __n = 0 THEN 0.0 ELSE
    (__n * coalesce(list_sum(list_transform(__cnts, lambda c: c * c * c)), 0)
     - coalesce(list_sum(list_transform(__cnts, lambda c: c * c)), 0)
       * coalesce(list_sum(list_transform(__cnts, lambda c: c * c)), 0))::DOUBLE / (__n * __n) END AS frequency,
  CASE WHEN cleared IS NULL THEN NULL WHEN __n < 2 THEN 0.0 ELSE
    ((__n - 1) * (len(list_filter(generate_series(1, __n - 1), lambda i: __codes[i + 1] > __codes[i]))
                - len(list_filter(generate_series(1, __n - 1), lambda i: __codes[i + 1] < __codes[i])))
     - len(list_filter(generate_series(1, __n - 1), lambda i: __codes[i + 1] <> __codes[i]))
       * len(list_filter(generate_series(1, __n - 1), lambda i: __codes[i + 1] <> __codes[i])))::DOUBLE
    / ((__n - 1) * (__n - 1)) END AS alternating,
  CASE WHEN cleared IS NULL THEN NULL WHEN __n < 3 THEN 0.0 ELSE
    coalesce(list_sum(list_transform(generate_series(2, __n - 1), lambda j:
      __n - len(list_distinct(list_transform(generate_series(0, __n - 1),
                                             lambda p: (p % j) * 2097152 + __codes[p + 1]))))), 0)::DOUBLE
  END AS periodicity,
  CASE WHEN cleared IS NULL THEN NULL WHEN __n < 3 THEN 0.0 ELSE
    coalesce(list_sum(list_transform(generate_series(2, __n - 1), lambda L:
      __n - L + 1 - len(list_distinct(list_transform(generate_series(1, __n - L + 1),
                                                     lambda i: substring(cleared, i, L)))))), 0)::DOUBLE
  END AS repetitions
FROM __f1
"""


_SOURCES = "SELECT DISTINCT id, id_type FROM id_edges WHERE id IS NOT NULL"
_SOURCE_FEATURES = _features(f"SELECT id, id_type, {_cleared()} AS cleared FROM ({_SOURCES})")


def _feature_query(name: str) -> str:
    return f"SELECT id, id_type, cleared, {name} FROM ({_SOURCE_FEATURES})"


FEATURE_FREQUENCY_SQL = _feature_query("frequency")
FEATURE_ALTERNATING_SQL = _feature_query("alternating")
FEATURE_PERIODICITY_SQL = _feature_query("periodicity")
FEATURE_REPETITIONS_SQL = _feature_query("repetitions")

NEIGHBOUR_COUNTS_LOGIN_SQL = """
SELECT id, id_type, count(*) AS neighbours_number FROM id_edges WHERE id_type = 'login' GROUP BY id, id_type
"""


def _properties(id_type: str, max_length: int | None = None, where: str = "TRUE") -> str:
    cleared = _cleared()
    if max_length is not None:
        cleared = f"CASE WHEN length({cleared}) <= {max_length} THEN {cleared} END"
    base = (
        f"SELECT id, id_type, count(*) AS neighbours_number, {cleared} AS cleared "
        f"FROM id_edges WHERE id_type = '{id_type}' AND ({where}) GROUP BY id, id_type"
    )
    return (
        "SELECT id, id_type, frequency, alternating, periodicity, repetitions, "
        f"neighbours_number::DOUBLE AS neighbours FROM ({_features(base)})"
    )


ID_PROPERTIES_LOGIN_SQL = _properties("login")
CAPPED_PROPERTIES_LOGIN_SQL = _properties("login", 128)

FEATURE_VECTOR_LOGIN_SQL = f"""
SELECT id, id_type,
  CASE WHEN frequency IS NULL OR alternating IS NULL OR periodicity IS NULL OR repetitions IS NULL
            OR neighbours IS NULL THEN NULL
       ELSE [frequency, alternating, periodicity, repetitions, neighbours] END AS features
FROM ({ID_PROPERTIES_LOGIN_SQL})
"""

FEATURE_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT id_type, '{f}' AS feature, count({f}) AS rows, avg({f}) AS mean, min({f}) AS min_value,
       max({f}) AS max_value FROM ({_properties(t)}) GROUP BY id_type HAVING count({f}) > 0"""
    for t in ("login", "email", "idfa", "gaid")
    for f in ("frequency", "alternating", "periodicity", "repetitions", "neighbours")
)

_UNIQUE_REQUESTS = "SELECT DISTINCT * FROM id_requests"

_COUNTS_BY_KEY = f"""
SELECT id, id_type, max({_count_text('neighbours_number')}) AS neighbours_number
FROM id_counts WHERE id IS NOT NULL AND id_type IS NOT NULL GROUP BY id, id_type
"""

PROFILE_IDS_SQL = f"""
WITH f AS ({_features(f"SELECT request_id, id, id_type, {_normalized()} AS normalized, {_cleared()} AS cleared FROM ({_UNIQUE_REQUESTS})")})
SELECT f.request_id, f.id, f.id_type, f.normalized, f.cleared, f.frequency, f.alternating, f.periodicity,
       f.repetitions, c.neighbours_number
FROM f LEFT JOIN ({_COUNTS_BY_KEY}) c ON f.id = c.id AND f.id_type = c.id_type
"""

EDGES_OF_TYPE_LOGIN_SQL = "SELECT * FROM id_edges WHERE id_type = 'login'"

ID_FAMILY_SQL = f"""
SELECT request_id, id_type,
  CASE WHEN id_type IN ('idfa', 'gaid') THEN 'device' WHEN id_type IN ('email', 'login') THEN 'human'
       ELSE 'unknown' END AS family
FROM ({_UNIQUE_REQUESTS})
"""

_DEVICE_RE = "^[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}"
_EMAIL_RE = "^[^@]+@[^@]+[.][^@]+"

MATCH_DEVICE_IDS_SQL = f"""
SELECT id, regexp_matches(id, '{_DEVICE_RE}') AS is_device_id
FROM (SELECT DISTINCT id FROM id_requests WHERE id IS NOT NULL)
"""

MATCH_EMAILS_SQL = f"""
SELECT id, regexp_matches(id, '{_EMAIL_RE}') AS is_email
FROM (SELECT DISTINCT id FROM id_requests WHERE id IS NOT NULL)
"""


def _reason(i: str = "id", t: str = "id_type") -> str:
    return (
        f"CASE WHEN {t} IN ('idfa', 'gaid') THEN CASE WHEN NOT regexp_matches(upper({i}), '{_DEVICE_RE}') "
        f"THEN 'bad_device_id' END "
        f"WHEN {t} = 'email' THEN CASE WHEN NOT regexp_matches({i}, '{_EMAIL_RE}') THEN 'bad_email' END "
        f"WHEN {t} = 'login' THEN NULL ELSE 'unknown_type' END"
    )


VALIDATE_IDS_SQL = f"""
SELECT id, id_type, ({_reason()}) IS NULL AS is_valid, {_reason()} AS reason
FROM (SELECT DISTINCT id, id_type FROM id_requests WHERE id IS NOT NULL AND id_type IS NOT NULL)
"""

TAG_IDS_SQL = "SELECT id || ' login' AS tagged_id FROM id_edges"

LOOKUP_NEIGHBOURS_SQL = f"""
SELECT max({_count_text('neighbours_number')}) AS neighbours_number
FROM id_counts WHERE id = '00000000-0000-0000-0000-000000000000' AND id_type = 'idfa'
HAVING count(*) > 0
"""

ATTACH_NEIGHBOURS_SQL = f"""
SELECT r.request_id, r.id, r.id_type, c.neighbours_number
FROM ({_UNIQUE_REQUESTS}) r LEFT JOIN ({_COUNTS_BY_KEY}) c ON r.id = c.id AND r.id_type = c.id_type
"""

NORMALIZE_IDS_SQL = f"SELECT id, id_type, {_normalized()} AS normalized FROM ({_SOURCES})"
CLEAR_IDS_SQL = f"SELECT id, id_type, {_cleared()} AS cleared FROM ({_SOURCES})"

LOAD_EDGES_SQL = "SELECT id, id_type, neighbour_id, neighbour_id_type FROM id_edges"

LOAD_NEIGHBOUR_COUNTS_SQL = f"""
SELECT id, id_type, {_count_text('neighbours_number')} AS neighbours_number FROM id_counts
"""

QUARANTINE_BAD_EDGES_SQL = """
SELECT *, CASE WHEN id IS NULL THEN 'null_id' ELSE 'null_id_type' END AS reason
FROM id_edges WHERE id IS NULL OR id_type IS NULL
"""

REFRESH_NEIGHBOUR_COUNTS_SQL = f"""
WITH fresh AS (
  SELECT id, id_type, count(*) AS n FROM id_edges
  WHERE id IS NOT NULL AND id_type IS NOT NULL GROUP BY id, id_type
)
SELECT coalesce(f.id, s.id) AS id, coalesce(f.id_type, s.id_type) AS id_type,
       CASE WHEN f.id IS NOT NULL THEN f.n ELSE s.neighbours_number END AS neighbours_number,
       CASE WHEN f.id IS NOT NULL THEN 'edges' ELSE 'snapshot' END AS origin
FROM fresh f FULL OUTER JOIN ({_COUNTS_BY_KEY}) s ON f.id = s.id AND f.id_type = s.id_type
"""

ID_TYPE_SUMMARY_SQL = """
SELECT id_type, count(*) AS edge_rows, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE neighbour_id IS NULL) AS null_neighbours,
       count(*) FILTER (WHERE id IS NULL) AS null_ids
FROM id_edges GROUP BY id_type
"""

QUARANTINE_INVALID_REQUESTS_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN id IS NULL THEN 'null_id' WHEN id_type IS NULL THEN 'null_id_type' ELSE {_reason()} END AS reason
  FROM ({_UNIQUE_REQUESTS})
)
SELECT request_id, id, id_type, channel, requested_at, reason IS NULL AS is_valid, reason FROM r
"""

LATE_EDGES_REPORT_SQL = """
SELECT CASE WHEN observed_at IS NULL THEN NULL
            ELSE DATE '1970-01-01' + CAST(floor(epoch_us(observed_at) / 86400000000) AS INTEGER) END AS day,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(observed_at) >= 86400000000) AS late_rows,
       count(*) FILTER (WHERE observed_at > ingested_at) AS ahead_rows,
       max(epoch_us(ingested_at) - epoch_us(observed_at)) / 3600000000.0 AS max_delay_hours
FROM id_edges GROUP BY 1
"""

BUILD_NEIGHBOUR_COUNTS_SQL = NEIGHBOUR_COUNTS_LOGIN_SQL
EXPORT_NEIGHBOURS_CSV_SQL = NEIGHBOUR_COUNTS_LOGIN_SQL
INCREMENTAL_NEIGHBOUR_COUNTS_SQL = NEIGHBOUR_COUNTS_LOGIN_SQL

LINK_COUNTS_ALL_TYPES_SQL = (
    "SELECT id, id_type, count(*) AS neighbours_number FROM id_edges GROUP BY id, id_type"
)

BUILD_PROPERTIES_SQL = f"""
SELECT id, id_type, frequency, alternating, periodicity, repetitions, neighbours
FROM ({_features(f"SELECT id, id_type, {_decimal_text('neighbours_number')} AS neighbours, {_cleared()} AS cleared FROM id_counts")})
"""

LATEST_REVIEW_LABELS_SQL = """
WITH d AS (SELECT * FROM review_labels WHERE label IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, id_type
                               ORDER BY reviewed_at DESC, label DESC, reviewer ASC) AS rn,
         count(*) OVER (PARTITION BY id, id_type) AS reviews,
         min(label) OVER (PARTITION BY id, id_type) = 0 AND max(label) OVER (PARTITION BY id, id_type) = 1 AS disagree
  FROM d
)
SELECT id, id_type, label, reviewer, reviewed_at, reviews, disagree FROM ranked WHERE rn = 1
"""

DUPLICATE_EDGE_REPORT_SQL = """
SELECT id, id_type, count(*) AS rows,
       count(DISTINCT (id, id_type, neighbour_id, neighbour_id_type, observed_at, ingested_at)) AS distinct_rows,
       count(DISTINCT (neighbour_id, neighbour_id_type)) AS distinct_links
FROM id_edges WHERE id_type = 'login' GROUP BY id, id_type
"""

DISTINCT_NEIGHBOUR_COUNTS_SQL = """
SELECT id, id_type,
       count(DISTINCT CASE WHEN neighbour_id IS NOT NULL THEN (neighbour_id, neighbour_id_type) END)
         AS distinct_neighbours
FROM id_edges WHERE id_type = 'login' GROUP BY id, id_type
"""

CASE_VARIANT_DEVICE_IDS_SQL = """
SELECT id_type, upper(id) AS normalized, count(DISTINCT id) AS variants, count(*) AS rows
FROM id_edges WHERE id IS NOT NULL AND id_type IN ('idfa', 'gaid')
GROUP BY id_type, upper(id) HAVING count(DISTINCT id) >= 2
"""

NORMALIZED_NEIGHBOUR_COUNTS_SQL = """
SELECT upper(id) AS normalized, id_type, count(*) AS neighbours_number
FROM id_edges WHERE id_type = 'idfa' AND id IS NOT NULL GROUP BY upper(id), id_type
"""

NEIGHBOUR_ONLY_IDS_SQL = """
SELECT neighbour_id, neighbour_id_type, count(*) AS links
FROM id_edges e
WHERE neighbour_id IS NOT NULL AND neighbour_id_type IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM id_edges s WHERE s.id = e.neighbour_id AND s.id_type = e.neighbour_id_type)
GROUP BY neighbour_id, neighbour_id_type
"""

TOP_HUBS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY neighbours_number DESC, id ASC) AS INTEGER) AS rank,
       id, id_type, neighbours_number
FROM (SELECT id, id_type, count(*) AS neighbours_number FROM id_edges
      WHERE id_type = 'idfa' AND id IS NOT NULL GROUP BY id, id_type)
QUALIFY rank <= 100
"""

INVALID_ID_RATES_SQL = f"""
SELECT id_type, count(*) AS ids, count(*) FILTER (WHERE ({_reason()}) IS NOT NULL) AS invalid,
       (count(*) FILTER (WHERE ({_reason()}) IS NOT NULL))::DOUBLE / count(*) AS share
FROM (SELECT DISTINCT id, id_type FROM id_edges
      WHERE id IS NOT NULL AND id_type IN ('login', 'email', 'idfa', 'gaid'))
GROUP BY id_type
"""

REQUEST_COVERAGE_SQL = f"""
WITH r AS ({_UNIQUE_REQUESTS}),
s AS (SELECT DISTINCT id, id_type FROM id_edges WHERE id IS NOT NULL AND id_type IS NOT NULL)
SELECT channel, count(*) AS requests, count(s.id) AS known, count(s.id)::DOUBLE / count(*) AS share
FROM r LEFT JOIN s ON r.id = s.id AND r.id_type = s.id_type
GROUP BY channel
"""

NEIGHBOUR_TYPE_MIX_SQL = """
SELECT id, id_type, neighbour_id_type, count(*) AS links
FROM id_edges WHERE id_type = 'login' GROUP BY id, id_type, neighbour_id_type
"""

WEIGHTED_VARIANCE_SQL = """
WITH v AS (
  SELECT id, id_type, count(*) AS v FROM id_edges WHERE id IS NOT NULL
  GROUP BY id, id_type, neighbour_id, neighbour_id_type
)
SELECT id, id_type, sum(v)::BIGINT AS links,
       (sum(v) * sum(v * v * v) - sum(v * v) * sum(v * v))::DOUBLE / (sum(v) * sum(v)) AS link_variance
FROM v GROUP BY id, id_type
"""

NEIGHBOUR_IN_DEGREE_SQL = """
SELECT neighbour_id, neighbour_id_type, count(*) AS links,
       count(DISTINCT CASE WHEN id IS NOT NULL THEN (id, id_type) END) AS sources
FROM id_edges WHERE neighbour_id IS NOT NULL AND neighbour_id_type IS NOT NULL
GROUP BY neighbour_id, neighbour_id_type
"""

NORMALIZED_PROPERTIES_IDFA_SQL = f"""
SELECT normalized, id_type, frequency, alternating, periodicity, repetitions, neighbours_number::DOUBLE AS neighbours
FROM ({_features(
    "SELECT upper(id) AS normalized, id_type, count(*) AS neighbours_number, "
    "replace(upper(id), '-', '') AS cleared FROM id_edges "
    "WHERE id_type = 'idfa' AND id IS NOT NULL GROUP BY upper(id), id_type"
)})
"""

STREAM_DAILY_LINK_COUNTS_SQL = """
WITH d AS (
  SELECT id, id_type, DATE '1970-01-01' + CAST(floor(epoch_us(observed_at) / 86400000000) AS INTEGER) AS day,
         epoch_us(ingested_at) AS arrived
  FROM id_edges WHERE id_type = 'login' AND observed_at IS NOT NULL
)
SELECT id, id_type, day, count(*) AS links FROM d
WHERE arrived <= (epoch_us(CAST(day AS TIMESTAMP)) + 2 * 86400000000)
GROUP BY id, id_type, day
"""

def _summary(where: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT id_type, '{f}' AS feature, count({f}) AS rows, avg({f}) AS mean
        FROM ({_properties(t, where=where)}) GROUP BY id_type HAVING count({f}) > 0"""
        for t in ("login", "email", "idfa", "gaid")
        for f in ("frequency", "alternating", "periodicity", "repetitions", "neighbours")
    )


FEATURE_DRIFT_SQL = f"""
WITH b AS ({_summary("ingested_at < TIMESTAMPTZ '2026-11-01 00:00:00+00'")}),
a AS ({_summary("TRUE")})
SELECT coalesce(a.id_type, b.id_type) AS id_type, coalesce(a.feature, b.feature) AS feature,
       coalesce(b.rows, 0) AS rows_before, b.mean AS mean_before,
       coalesce(a.rows, 0) AS rows_after, a.mean AS mean_after, a.mean - b.mean AS mean_change
FROM b FULL OUTER JOIN a ON a.id_type = b.id_type AND a.feature = b.feature
"""

REQUEST_VELOCITY_SQL = f"""
SELECT id, id_type, channel, to_timestamp(CAST(floor(epoch_us(requested_at) / 3600000000) AS BIGINT) * 3600) AS hour,
       count(*) AS requests, count(*) >= 5 AS is_burst
FROM ({_UNIQUE_REQUESTS}) WHERE id IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

# Identifiers are numbered in (id, id_type) order, so the smallest number names a group.
IDENTITY_GROUPS_SQL = """
WITH RECURSIVE names AS (
    SELECT id, id_type, row_number() OVER (ORDER BY id, id_type) AS n FROM (
        SELECT id, id_type FROM id_edges UNION SELECT neighbour_id, neighbour_id_type FROM id_edges)
    WHERE id IS NOT NULL AND id_type IS NOT NULL
), links AS (
    SELECT greatest(s.n, t.n) AS a, least(s.n, t.n) AS b
    FROM id_edges e
    JOIN names s ON s.id = e.id AND s.id_type = e.id_type
    JOIN names t ON t.id = e.neighbour_id AND t.id_type = e.neighbour_id_type
    WHERE s.n <> t.n
    GROUP BY 1, 2 HAVING count(DISTINCT epoch_us(observed_at) // 86400000000) >= 2
), ends AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links
), hubs AS (SELECT a FROM ends GROUP BY a HAVING count(*) > 20
), kept AS (SELECT a, b FROM ends WHERE a NOT IN (FROM hubs) AND b NOT IN (FROM hubs)
), reach(a, b) AS (SELECT a, a FROM kept UNION SELECT r.a, k.b FROM reach r JOIN kept k ON k.a = r.b
), member AS (SELECT a, min(b) AS g FROM reach GROUP BY a)
SELECT i.id, i.id_type, f.id AS group_id, f.id_type AS group_id_type, count(*) OVER (PARTITION BY m.g) AS members
FROM member m JOIN names i ON i.n = m.a JOIN names f ON f.n = m.g
"""

# Query name -> SQL, for the jobs whose result these statements define exactly.
EXPECTED_SQL = {
    "feature_frequency": FEATURE_FREQUENCY_SQL,
    "feature_alternating": FEATURE_ALTERNATING_SQL,
    "feature_periodicity": FEATURE_PERIODICITY_SQL,
    "feature_repetitions": FEATURE_REPETITIONS_SQL,
    "weighted_variance": WEIGHTED_VARIANCE_SQL,
    "id_properties": ID_PROPERTIES_LOGIN_SQL,
    "capped_properties": CAPPED_PROPERTIES_LOGIN_SQL,
    "profile_ids": PROFILE_IDS_SQL,
    "feature_vector": FEATURE_VECTOR_LOGIN_SQL,
    "feature_summary": FEATURE_SUMMARY_SQL,
    "edges_of_type": EDGES_OF_TYPE_LOGIN_SQL,
    "id_family": ID_FAMILY_SQL,
    "match_device_ids": MATCH_DEVICE_IDS_SQL,
    "match_emails": MATCH_EMAILS_SQL,
    "validate_ids": VALIDATE_IDS_SQL,
    "tag_ids": TAG_IDS_SQL,
    "lookup_neighbours": LOOKUP_NEIGHBOURS_SQL,
    "attach_neighbours": ATTACH_NEIGHBOURS_SQL,
    "normalize_ids": NORMALIZE_IDS_SQL,
    "clear_ids": CLEAR_IDS_SQL,
    "load_edges": LOAD_EDGES_SQL,
    "load_neighbour_counts": LOAD_NEIGHBOUR_COUNTS_SQL,
    "quarantine_bad_edges": QUARANTINE_BAD_EDGES_SQL,
    "refresh_neighbour_counts": REFRESH_NEIGHBOUR_COUNTS_SQL,
    "incremental_neighbour_counts": INCREMENTAL_NEIGHBOUR_COUNTS_SQL,
    "id_type_summary": ID_TYPE_SUMMARY_SQL,
    "quarantine_invalid_requests": QUARANTINE_INVALID_REQUESTS_SQL,
    "late_edges_report": LATE_EDGES_REPORT_SQL,
    "export_neighbours_csv": EXPORT_NEIGHBOURS_CSV_SQL,
    "build_neighbour_counts": BUILD_NEIGHBOUR_COUNTS_SQL,
    "link_counts_all_types": LINK_COUNTS_ALL_TYPES_SQL,
    "build_properties": BUILD_PROPERTIES_SQL,
    "latest_review_labels": LATEST_REVIEW_LABELS_SQL,
    "duplicate_edge_report": DUPLICATE_EDGE_REPORT_SQL,
    "distinct_neighbour_counts": DISTINCT_NEIGHBOUR_COUNTS_SQL,
    "case_variant_device_ids": CASE_VARIANT_DEVICE_IDS_SQL,
    "normalized_neighbour_counts": NORMALIZED_NEIGHBOUR_COUNTS_SQL,
    "neighbour_only_ids": NEIGHBOUR_ONLY_IDS_SQL,
    "top_hubs": TOP_HUBS_SQL,
    "invalid_id_rates": INVALID_ID_RATES_SQL,
    "request_coverage": REQUEST_COVERAGE_SQL,
    "neighbour_type_mix": NEIGHBOUR_TYPE_MIX_SQL,
    "neighbour_in_degree": NEIGHBOUR_IN_DEGREE_SQL,
    "normalized_properties": NORMALIZED_PROPERTIES_IDFA_SQL,
    "feature_drift": FEATURE_DRIFT_SQL,
    "request_velocity": REQUEST_VELOCITY_SQL,
    "identity_groups": IDENTITY_GROUPS_SQL,
}
