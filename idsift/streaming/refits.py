"""A model of arriving identifiers that is watched week by week and fitted anew when their scores drift."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.operators.forest import EmptyTrainingSample
from idsift.operators.graph import utc_day
from idsift.operators.properties import with_link_features
from idsift.plans.scoring import ScoreParams, ScoreRun
from idsift.session import list_names, read_marker, write_marker
from idsift.streaming.io import BatchFolderSink, persisted, run_until_caught_up

ARRIVED_SCHEMA = T.StructType([T.StructField("week", T.DateType(), True), T.StructField("id", T.StringType(), True)])
WEEKS_SCHEMA = "week date, ids long, model long, shift double, drifted boolean"
#: Buckets that scores between 0 and 1 fall into; one task orders the scores of one bucket.
BUCKETS = 1 << 16
#: A shift this many times the usual one comes by chance in one week of a hundred.
UNUSUAL = 1.63


def largest_gap(scores: DataFrame) -> float:
    """The largest gap between the cumulative distributions of ``score`` where ``is_new`` and elsewhere.

    Each distinct score is one row. Sums per bucket give each bucket its start, so no task orders all scores.
    """
    new, old = (F.count_if(F.col("is_new") == side) for side in (True, False))
    counted = scores.groupBy("score").agg(new.alias("new"), old.alias("old")).withColumn("bucket", F.floor(F.col("score") * BUCKETS))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # at most one row per bucket
    totals = counted.groupBy("bucket").agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    starts = totals.select("bucket", *[F.coalesce(F.sum(side).over(before), F.lit(0)).alias(f"{side}_before") for side in ("new", "old")])
    everyone = counted.agg(F.sum("new"), F.sum("old")).first()
    inside = Window.partitionBy("bucket").orderBy("score")
    share = [(F.sum(side).over(inside) + F.col(f"{side}_before")) / F.lit(n) for side, n in zip(("new", "old"), everyone)]
    return counted.join(F.broadcast(starts), "bucket").select(F.abs(share[0] - share[1]).alias("gap")).agg(F.max("gap")).first()[0]


class StreamingRefits:
    """Scores the distinct ids of each week and fits the model anew after a week whose scores drifted.

    Weeks run from Monday to Sunday, UTC, and requests arrive in time order. A week ends when a later one
    begins. Its model was fitted on the edge rows that had arrived by the end of an earlier week, the reference. Each model
    is stored under its number, and each ended week leaves a note with the model and
    reference then in force, so a restarted stream goes on from there.
    """

    def __init__(self, spark: SparkSession, out_dir: str, id_type: str = "login", params: ScoreParams = ScoreParams()):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.id_type = id_type
        self.params = params
        self.arrived = BatchFolderSink(f"{self.out}/arrived")

    def _notes(self) -> list[dict]:
        names = sorted(n for n in list_names(self.spark, f"{self.out}/weeks") if not n.startswith("."))
        return [json.loads(read_marker(self.spark, f"{self.out}/weeks/{n}")) for n in names]

    def _fit(self, edges: DataFrame, number: int, week: dt.date) -> bool:
        """Fit model ``number`` at the end of ``week``; False if there is nothing to train on."""
        end = dt.datetime.combine(week + dt.timedelta(days=7), dt.time(), dt.timezone.utc)
        try:
            ScoreRun(self.spark, f"{self.out}/model-{number}", (self.id_type,), self.params).run(edges.where(F.col("ingested_at") < F.lit(end)), replace=True)
        except EmptyTrainingSample:
            return False
        return True

    def _judge(self, ids: DataFrame, edges: DataFrame, week: dt.date, last: dict | None) -> dict:
        """One week's row, with the model and reference in force after it; ``model`` is 0 while none could be fitted."""
        count = ids.where(F.col("week") == F.lit(week)).count()
        row = {"week": str(week), "ids": count, "model": 1, "shift": 0.0, "drifted": False, "next_model": 1, "reference": str(week)}
        if last is None:
            return row if self._fit(edges, 1, week) else row | {"model": 0}
        reference, model = dt.date.fromisoformat(last["reference"]), last["next_model"]
        run = ScoreRun.load(self.spark, f"{self.out}/model-{model}", self.id_type)
        both = ids.where(F.col("week").isin(week, reference))
        feats = with_link_features(both.select("id", F.lit(self.id_type).alias("id_type")).distinct(), run.neighbours())
        scored = run.score(feats.withColumn("neighbours", F.col("neighbours").cast("double"))).select("id", F.col("anomaly_proba").alias("score"))
        shift = largest_gap(both.join(scored, "id").select("score", (F.col("week") == F.lit(week)).alias("is_new")))
        others = ids.where(F.col("week") == F.lit(reference)).count()
        row |= {"model": model, "next_model": model, "shift": shift, "reference": str(reference)}
        if shift > UNUSUAL * math.sqrt(1 / count + 1 / others):
            row |= {"drifted": True, "next_model": model + 1, "reference": str(week)}
        return row

    def _weeks(self, edges: DataFrame, until: dt.date | None) -> list[dict]:
        """Judge the weeks that have no note yet and return all; those before ``until`` have ended and get one."""
        notes = self._notes()
        ids = self.arrived.read(self.spark, ARRIVED_SCHEMA).distinct()
        with persisted(ids):
            noted = {note["week"] for note in notes}
            weeks = sorted(r["week"] for r in ids.select("week").distinct().collect())  # one row per week
            for week in weeks:
                if str(week) in noted or (until and week >= until):
                    continue
                note = self._judge(ids, edges, week, next((n for n in reversed(notes) if n["model"]), None))
                notes.append(note)
                if until:
                    if note["drifted"]:
                        self._fit(edges, note["next_model"], week)
                    write_marker(self.spark, f"{self.out}/weeks/{week}", json.dumps(note))
        return notes

    def run(self, attempts: DataFrame, edges: DataFrame) -> DataFrame:
        def write(batch: DataFrame, batch_id: int) -> None:
            day = F.date_sub(utc_day("requested_at"), F.weekday(utc_day("requested_at")))
            own = batch.where((F.col("id_type") == F.lit(self.id_type)) & F.col("id").isNotNull())
            self.arrived(own.select(day.alias("week"), "id").distinct(), batch_id)
            latest = self.arrived.read(self.spark, ARRIVED_SCHEMA).agg(F.max("week")).first()[0]
            if latest:
                self._weeks(edges, latest)

        run_until_caught_up(attempts.writeStream.outputMode("append").foreachBatch(write), f"{self.out}/checkpoint")
        return self.result(edges)

    def result(self, edges: DataFrame) -> DataFrame:
        """A row per week: ``week``, ``ids``, ``model``, ``shift`` and ``drifted``; the last week as far as it has arrived."""
        rows = [(dt.date.fromisoformat(n["week"]), n["ids"], n["model"], n["shift"], n["drifted"]) for n in self._weeks(edges, None) if n["model"]]
        return self.spark.createDataFrame(rows, WEEKS_SCHEMA)
