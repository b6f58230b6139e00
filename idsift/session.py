"""Session-level helpers: where jobs keep their outputs, and file-system checks.

Jobs that write intermediate or final tables need a folder every executor can reach. They
use the folder the session names in ``spark.checkpoint.dir``. Only a local-mode session
(one machine, where a local folder is shared by construction) gets a fresh temporary
folder when that setting is unset; on a cluster the setting is required.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not _local_master(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors, or pass an "
                "explicit output location"
            )
        d = tempfile.mkdtemp(prefix="idsift-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared work folder for one run."""
    return f"{shared_dir(spark)}/idsift/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the session's shared work folder and read it back.

    Cuts the lineage, so a lost executor repeats only the stage that follows.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small new file - used to mark a unit of work complete. Fails if it exists."""
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


_NARROW_NODES = {
    "Project",
    "Filter",
    "LogicalRelation",
    "LocalRelation",
    "LogicalRDD",
    "SubqueryAlias",
    "Generate",
    "DataSourceV2Relation",
}


def _is_narrow(df) -> bool:
    """True when the optimised plan only scans, filters and projects (no shuffle)."""
    try:
        nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    except Exception:
        return False
    return all(str(n.get("class", "")).rsplit(".", 1)[-1] in _NARROW_NODES for n in nodes)


def spread_for_cpu(df, min_partitions: int | None = None):
    """Give a CPU-heavy stage at least one task per core.

    A small table read from storage arrives as a single split, which would run expensive
    per-row work on one core. When ``df`` is such a scan (no shuffle in its plan, so counting
    its splits runs nothing) and has fewer splits than the default parallelism, it is spread
    round-robin. Large inputs, which already have many splits, and shuffled inputs, which AQE
    sizes, pass through untouched.
    """
    if df.isStreaming or not _is_narrow(df):
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by a local-mode session's Python workers.

    Pandas UDFs refer to functions of this package by module name, so executors must be able
    to import it. On a cluster the package is installed on the executors or passed with
    ``--py-files``; a local-mode session (driver and workers on one machine) gets it zipped once
    per application and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not _local_master(spark):
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    zip_dir = tempfile.mkdtemp(prefix="idsift-pyfiles-")
    zip_path = os.path.join(zip_dir, "idsift.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)
