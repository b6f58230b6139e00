"""Command-line scoring job.

    spark-submit --py-files idsift.zip idsift/plans/score_job.py \\
        --edges hdfs:///graph/edges --output hdfs:///runs/login --id-type login

Reads the edge table (Parquet, or CSV with a header row) as four strings bound by position,
runs (or resumes) the scoring stages under ``--output`` and prints the twenty most unusual
identifiers. ``--csv`` also writes the three tables as CSV files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from idsift.operators.scores import preview_scores
from idsift.plans.scoring import ScoreParams, ScoreRun, export_csv
from idsift.sources.tables import read_edges


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Score user identifiers of one type for abnormality.")
    p.add_argument("--edges", required=True, help="edge table location")
    p.add_argument("--edges-format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--output", required=True, help="folder for the run's tables")
    p.add_argument("--id-type", default="login")
    p.add_argument("--anomaly-rate", type=float, default=0.1)
    p.add_argument("--training-sample-rate", type=float, default=0.5)
    p.add_argument("--trees", type=int, default=100)
    p.add_argument("--max-samples", type=int, default=256)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--with-scaling", action="store_true")
    p.add_argument("--replace", action="store_true", help="replace the tables of an earlier run in --output")
    p.add_argument("--csv", action="store_true", help="also write the tables as CSV files")
    p.add_argument("--header", action="store_true", help="write CSV files with a header row")
    p.add_argument("--overwrite", action="store_true", help="replace existing CSV files")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"idsift-score-{args.id_type}").getOrCreate()
    edges = read_edges(spark, args.edges, fmt=args.edges_format, header=True)
    params = ScoreParams(
        anomaly_rate=args.anomaly_rate,
        training_sample_rate=args.training_sample_rate,
        trees=args.trees,
        max_samples=args.max_samples,
        seed=args.seed,
        with_scaling=args.with_scaling,
    )
    run = ScoreRun(spark, args.output, (args.id_type,), params)
    scores = run.run(edges, replace=args.replace)
    if args.csv:
        export_csv(run, f"{args.output}/csv", header=args.header, mode="overwrite" if args.overwrite else "errorifexists")
    preview_scores(scores, 20).show(truncate=False)


if __name__ == "__main__":
    main()
