"""Session helpers: spreading CPU-heavy stages, work folders and quarantine splits."""

import logging

from pyspark.sql import functions as F

from idsift.jobs import graph as graph_jobs
from idsift.session import _is_narrow, new_run_dir, shared_dir, spread_for_cpu
from tests.conftest import data_dir


def test_spread_only_touches_plain_scans(spark):
    path = data_dir("sf0.001") + "/id_counts.parquet"
    scan = spark.read.parquet(path).where("id IS NOT NULL").select("id")
    assert _is_narrow(scan)
    assert spread_for_cpu(scan).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    shuffled = spark.read.parquet(path).groupBy("id").count()
    assert not _is_narrow(shuffled)
    assert spread_for_cpu(shuffled) is shuffled


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))


def test_quarantine_reports_counts(spark, out_dir, caplog):
    caplog.set_level(logging.INFO, logger="idsift")
    bad = graph_jobs.quarantine_bad_edges(spark, data_dir("odd"), output_dir=out_dir)
    edges = spark.read.parquet(data_dir("odd") + "/id_edges.parquet")
    n_bad = edges.where(F.col("id").isNull() | F.col("id_type").isNull()).count()
    assert bad.count() == n_bad
    assert f"{edges.count() - n_bad} usable, {n_bad} quarantined" in caplog.text
