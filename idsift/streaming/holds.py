"""Requests held for a check as they arrive, by their identifier's anomaly score and its pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.operators.forest import ForestSet
from idsift.operators.requests import MICROS_PER_HOUR, with_pace
from idsift.streaming.io import BatchFolderSink, persisted, run_until_caught_up
from idsift.streaming.requests import ArrivalScores, stored_once, unique_arrivals

_ARRIVED = [
    T.StructField("request_id", T.LongType(), True),
    T.StructField("id", T.StringType(), True),
    T.StructField("id_type", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
]
ARRIVED_SCHEMA = T.StructType(_ARRIVED)
HELD_SCHEMA = T.StructType(
    _ARRIVED
    + [
        T.StructField("recent", T.LongType(), True),
        T.StructField("anomaly_proba", T.DoubleType(), True),
        T.StructField("hold", T.BooleanType(), True),
    ]
)


class StreamingRequestHolds:
    """Hold a request when its identifier made ``burst`` requests within an hour or scores above its type's cutoff.

    Requests arrive in time order. Each micro-batch stores the requests of the last hour, which is
    all that the next one looks back on, so its work doesn't grow with the age of the stream.
    Models, link counts and cutoffs are fixed before the stream starts. A replayed micro-batch
    reads the same stored hour and gives the same rows.
    """

    def __init__(self, spark: SparkSession, out_dir: str, burst: int = 5):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.burst = int(burst)
        self.decisions = BatchFolderSink(f"{self.out}/decisions")
        self.last_hour = BatchFolderSink(f"{self.out}/last_hour")

    def _write(self, arrived: DataFrame, batch_id: int, score: ArrivalScores, cutoffs: DataFrame) -> None:
        earlier = self.last_hour.read_batch(arrived.sparkSession, batch_id - 1, ARRIVED_SCHEMA)
        # Scoring is the costly part, so both sinks read one persisted pass over it.
        with persisted(arrived) as batch, persisted(score(batch)) as scored:
            rows = scored.withColumn("_new", F.lit(True)).unionByName(earlier.withColumn("_new", F.lit(False)), allowMissingColumns=True)
            paced = with_pace(rows, F.col("_new")).join(F.broadcast(cutoffs), "id_type", "left")  # one cutoff per type
            hold = (F.col("recent") >= self.burst) | (F.col("anomaly_proba") > F.col("cutoff"))
            held = paced.withColumn("hold", F.coalesce(hold, F.lit(False)))
            self.decisions(held.select(*HELD_SCHEMA.fieldNames()), batch_id)
            at = F.unix_micros("requested_at")
            latest = rows.agg(F.max(at).alias("latest")).first()["latest"]
            kept = rows.where(at >= F.lit(latest) - F.lit(MICROS_PER_HOUR))
            self.last_hour(kept.select(*ARRIVED_SCHEMA.fieldNames()), batch_id)

    def run(self, requests: DataFrame, neighbours: DataFrame, forests: ForestSet, cutoffs: DataFrame, model_inputs=None) -> DataFrame:
        """Process what has arrived; ``cutoffs`` has one row per type (``id_type``, ``cutoff``)."""
        score = ArrivalScores(neighbours, forests, f"{self.out}/links", model_inputs)
        reqs = unique_arrivals(requests).select(*ARRIVED_SCHEMA.fieldNames())
        limits = stored_once(cutoffs.select("id_type", "cutoff"), f"{self.out}/cutoffs")
        run_until_caught_up(
            reqs.writeStream.outputMode("append").foreachBatch(lambda df, batch_id: self._write(df, batch_id, score, limits)),
            f"{self.out}/checkpoint",
        )
        return self.result()

    def result(self) -> DataFrame:
        return self.decisions.read(self.spark, HELD_SCHEMA)
