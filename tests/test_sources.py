"""Sources and sinks: SQL views with bound parameters, positional CSV edges, the command-line job."""

import os

from idsift.plans import score_job
from idsift.plans.scoring import ScoreParams, ScoreRun, export_csv
from idsift.sources.tables import read_edges, read_neighbours
from idsift.sources.text import write_csv
from idsift.sources.views import lookup_neighbours_sql, neighbour_counts_sql, register_views
from idsift.types import EDGES_SCHEMA


def test_views_with_parameters(spark):
    edges = spark.createDataFrame(
        [("o'x", "login", "a", "other"), ("o'x", "login", None, None), ("y", "Login", "a", "other")], EDGES_SCHEMA
    )
    register_views(spark, edges=edges, neighbours=edges.groupBy("id", "id_type").count().withColumnRenamed("count", "neighbours_number"))
    assert sorted(map(tuple, neighbour_counts_sql(spark, "login").collect())) == [("o'x", "login", 2)]
    assert [r[0] for r in lookup_neighbours_sql(spark, "o'x", "login").collect()] == [2]
    assert lookup_neighbours_sql(spark, "x' OR '1'='1", "login").collect() == []


def test_csv_edges_bind_by_position(spark, out_dir):
    # A header with other names, as some exports spell the first column differently.
    path = os.path.join(out_dir, "edges.csv")
    with open(path, "w") as f:
        f.write('id1,kind,other,other_kind\ngfhjk,login,"n,1",other\n  pad ,login,,\n')
    got = [tuple(r) for r in read_edges(spark, path, fmt="csv").collect()]
    assert got == [("gfhjk", "login", "n,1", "other"), ("  pad ", "login", None, None)]


def test_neighbours_csv_without_header(spark, out_dir):
    path = os.path.join(out_dir, "n.csv")
    rows = spark.createDataFrame([("a", "login", "007"), ("b", "login", "x")], "id string, id_type string, neighbours_number string")
    write_csv(rows, path)
    assert sorted(map(tuple, read_neighbours(spark, path, fmt="csv").collect())) == [("a", "login", 7), ("b", "login", None)]


def test_command_line_job_and_csv_export(spark, out_dir):
    from tests.conftest import data_dir

    edges = os.path.join(data_dir("sf0.001"), "id_edges.parquet")
    out = os.path.join(out_dir, "run")
    score_job.main(["--edges", edges, "--output", out, "--id-type", "email", "--trees", "10", "--csv", "--header"])
    run = ScoreRun(spark, out, ("email",), ScoreParams(trees=10))
    assert run.scores().count() == run.neighbours().count() > 0
    names = sorted(os.listdir(os.path.join(out, "csv")))
    assert names == ["anomaly_probas_email.csv", "neighbours_number_email.csv", "properties_email.csv"]
    export_csv(run, os.path.join(out, "csv"), header=True, mode="overwrite")


def test_command_line_job_reads_csv_edges_by_position(spark, out_dir):
    from tests.conftest import data_dir

    edges = spark.read.parquet(os.path.join(data_dir("sf0.001"), "id_edges.parquet"))
    renamed = edges.select(*[edges[c].alias(f"c{i}") for i, c in enumerate(edges.columns[:4])])
    path = os.path.join(out_dir, "edges_csv")
    write_csv(renamed, path, header=True)
    out = os.path.join(out_dir, "run")
    score_job.main(["--edges", path, "--edges-format", "csv", "--output", out, "--id-type", "login", "--trees", "5"])
    run = ScoreRun(spark, out, ("login",), ScoreParams(trees=5))
    want = edges.where("id_type = 'login'").groupBy("id", "id_type").count()
    got = run.neighbours()
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_csv_without_line_breaks_in_values_is_split(spark, out_dir):
    """Made-up links; one value with a line break keeps a file whole."""
    rows = [(f"id {i}", 'a"b' if i % 9 else "", "x,y", None) for i in range(5000)]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for more, least, most in (([], 4, 99), ([("line\nbreak", "t", '"', "u")], 1, 1)):
            path = os.path.join(out_dir, f"edges{len(more)}")
            write_csv(spark.createDataFrame(rows + more, EDGES_SCHEMA).coalesce(1), path, header=True)
            back = read_edges(spark, path, fmt="csv")
            assert least <= back.rdd.getNumPartitions() <= most
            assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows + more, key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
