"""Graph counts and reports on hand-built edges with repeats, NULLs and case variants."""

import datetime as dt
from collections import Counter

from idsift.operators import graph
from idsift.sources.tables import edges_by_position

T0 = dt.datetime(2026, 10, 1, 12, 0, tzinfo=dt.timezone.utc)

# Made-up links: an exact repeat, a repeated link at another time, NULL neighbours,
# case and spacing variants of types, a device id in two cases and a NULL id.
ROWS = [
    ("gfhjk", "login", "n1", "other", T0, T0),
    ("gfhjk", "login", "n1", "other", T0, T0),
    ("gfhjk", "login", "n1", "other", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1)),
    ("gfhjk", "login", None, None, T0, T0),
    ("gfhjk", "login", "n2", "email", T0, T0 + dt.timedelta(days=3)),
    ("asd", "login", "gfhjk", "login", T0, T0),
    ("asd", "Login", "n1", "other", T0, T0),
    ("asd", " login", "n1", "other", None, T0),
    ("AB-CD", "idfa", "n3", "gaid", T0 + dt.timedelta(hours=2), T0),
    ("ab-cd", "idfa", "n3", "gaid", T0, T0),
    ("ab-cd", "idfa", "N3", "gaid", T0, T0),
    (None, "login", "n4", "other", T0, T0),
    ("q", None, "n4", "other", T0, T0),
]
SCHEMA = "id string, id_type string, neighbour_id string, neighbour_id_type string, observed_at timestamp, ingested_at timestamp"


def _edges(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_count_neighbours_counts_every_row(spark):
    got = _rows(graph.count_neighbours(_edges(spark), "login"))
    want = Counter((r[0], r[1]) for r in ROWS if r[1] == "login")
    assert got == sorted(((k[0], k[1], v) for k, v in want.items()), key=repr)
    assert sum(r[2] for r in got) == sum(1 for r in ROWS if r[1] == "login")


def test_link_counts_sum_to_rows(spark):
    got = graph.link_counts(_edges(spark)).collect()
    assert sum(r["neighbours_number"] for r in got) == len(ROWS)
    assert len(got) == len({(r[0], r[1]) for r in ROWS})


def test_distinct_and_duplicate_reports(spark):
    dist = {r["id"]: r["distinct_neighbours"] for r in graph.distinct_neighbour_counts(_edges(spark), "login").collect()}
    assert dist == {"gfhjk": 2, "asd": 1, None: 1}
    dup = {r["id"]: tuple(r)[2:] for r in graph.duplicate_edge_report(_edges(spark), "login").collect()}
    assert dup["gfhjk"] == (5, 4, 3)


def test_case_variants_and_normalised_counts(spark):
    got = _rows(graph.case_variant_device_ids(_edges(spark)))
    assert got == [("idfa", "AB-CD", 2, 3)]
    norm = _rows(graph.normalized_neighbour_counts(_edges(spark), "idfa"))
    assert norm == [("AB-CD", "idfa", 3)]


def test_neighbour_only_ids(spark):
    got = {(r[0], r[1]): r[2] for r in graph.neighbour_only_ids(_edges(spark)).collect()}
    sources = {(r[0], r[1]) for r in ROWS}
    want = Counter((r[2], r[3]) for r in ROWS if r[2] is not None and r[3] is not None and (r[2], r[3]) not in sources)
    assert got == dict(want)
    assert ("gfhjk", "login") not in got


def test_top_hubs_breaks_ties_by_id(spark):
    got = sorted(tuple(r) for r in graph.top_hubs(_edges(spark), "idfa", k=5).collect())
    assert got == [(1, "ab-cd", "idfa", 2), (2, "AB-CD", "idfa", 1)]


def test_link_variance(spark):
    got = {r["id"]: (r["links"], r["link_variance"]) for r in graph.link_variance(_edges(spark)).collect() if r["id"] == "gfhjk"}
    # multiplicities 3 (n1/other), 1 (NULL/NULL), 1 (n2/email) over 5 rows
    v = [3, 1, 1]
    n = 5
    want = sum(x ** 3 for x in v) / n - (sum(x * x for x in v) / n) ** 2
    assert got["gfhjk"][0] == 5 and abs(got["gfhjk"][1] - want) < 1e-12


def test_late_edges_report(spark):
    rows = {r["day"]: tuple(r)[1:] for r in graph.late_edges_report(_edges(spark)).collect()}
    assert rows[None][0] == 1 and rows[None][3] is None
    day = dt.date(2026, 10, 1)
    assert rows[day][0] == len(ROWS) - 1
    assert rows[day][1] == 1  # the row that arrived three days later
    assert rows[day][2] == 1  # the row observed after it arrived
    assert abs(rows[day][3] - 72.0) < 1e-9


def test_edges_bind_by_position(spark):
    df = spark.createDataFrame([("a", "login", "b", "other")], "id1 string, t string, n string, nt string")
    assert edges_by_position(df).columns == ["id", "id_type", "neighbour_id", "neighbour_id_type"]
    assert edges_by_position(df).collect()[0][0] == "a"
