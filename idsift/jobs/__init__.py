"""Ready-made jobs over a directory of Parquet tables.

Every job takes a ``SparkSession`` and the directory holding the tables (``id_edges``,
``id_counts``, ``id_requests``, ``review_labels``), plus keyword parameters with the
project's defaults, and returns a DataFrame. Jobs that write outputs take an
``output_dir``; without one they write under the session's ``spark.checkpoint.dir``.
"""
