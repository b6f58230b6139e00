"""The scoring job: edges -> neighbours -> properties -> training sample -> forest -> scores.

Each stage writes a table under the run's output folder, partitioned by identifier type,
and the next stage reads that table back. The folder records the parameters and types of the
run. A stopped run restarted with the same ones over the same input reuses finished stages,
redoes an interrupted one and ends with the same tables as an uninterrupted run. Any other run
is refused while the folder holds finished scores, unless it is to replace them.
Reading stage outputs back also cuts lineage, so a lost executor only costs the tasks of
the current stage.

One forest is fitted per identifier type, on that type's rows only; all types are counted,
featurised, fitted and scored in the same passes.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idsift.operators.forest import NODE_SCHEMA, EmptyTrainingSample, ForestSet, fit_forest_nodes
from idsift.operators.graph import count_neighbours_of_types
from idsift.operators.model import (
    complete_features,
    scaler_apply,
    scaler_fit,
    scaler_stats,
    training_flag,
    training_sample,
)
from idsift.operators.properties import PROPERTY_COLUMNS, properties_from_neighbours
from idsift.plans.storage import stage_complete, stage_folder, write_stage
from idsift.session import list_names, read_marker, write_marker
from idsift.types import FEATURES, NEIGHBOURS_SCHEMA, PROPERTIES_SCHEMA, SCORES_SCHEMA, SPELLING_FEATURES

STAGES = ("neighbours", "properties", "scaler", "model", "scores")

_SCORES_STAGE_SCHEMA = T.StructType(
    SCORES_SCHEMA.fields + [T.StructField("in_training", T.BooleanType(), True)]
)


@dataclass(frozen=True)
class ScoreParams:
    """Parameters of a scoring run. ``anomaly_rate`` only sets the flagging cutoff; it never
    changes a score."""

    anomaly_rate: float = 0.1
    training_sample_rate: float = 0.5
    trees: int = 100
    max_samples: int = 256
    seed: int = 42
    with_scaling: bool = False


class StopRun(Exception):
    """Raised by a run asked to stop after a given stage (used to exercise restarts)."""


class OutputExists(ValueError):
    """Raised when the output folder holds the scores of a run with other parameters or input."""


class ScoreRun:
    """One scoring run over ``id_types`` writing its stage tables under ``output_dir``.

    A run that replaces an earlier one writes to a subfolder of its own. Readers turn to it when
    its scores are complete, so all tables change together and a failed run changes nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        id_types: tuple[str, ...],
        params: ScoreParams = ScoreParams(),
    ):
        self.spark = spark
        self.out = output_dir.rstrip("/")
        self.id_types = tuple(id_types)
        self.params = params
        self._folder: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str, id_type: str) -> "ScoreRun":
        """The stored run in ``output_dir``, with its own parameters, to score ids of ``id_type``."""
        found = cls(spark, output_dir, (id_type,))
        found._folder = found.folder()
        if not stage_complete(spark, found.path("model")):
            raise FileNotFoundError(f"{output_dir} holds no complete model")
        number = found._earlier().index(found._folder)
        record = json.loads(read_marker(spark, f"{found.out}/_run_{number}"))
        if id_type not in record["types"]:
            raise ValueError(f"the model in {output_dir} was fitted for {record['types']}, not for {id_type!r}")
        found.params = ScoreParams(**{k: v for k, v in record.items() if k not in ("types", "source")})
        return found

    def score(self, properties: DataFrame) -> DataFrame:
        """Add ``anomaly_proba`` to rows of the properties table with the stored model."""
        raw = properties.withColumn("link_count", F.col("neighbours").cast("long"))
        scored = self.forests().score(self.model_inputs(raw))
        return scored.drop(*FEATURES).withColumnRenamed("link_count", "neighbours")

    def _earlier(self) -> list[str]:
        """Folders of the runs recorded so far, oldest first."""
        numbers = sorted(int(n[len("_run_"):]) for n in list_names(self.spark, self.out) if n.startswith("_run_"))
        return [self.out if n == 0 else f"{self.out}/run-{n}" for n in numbers]

    def _finished(self, folder: str) -> bool:
        return stage_complete(self.spark, f"{folder}/anomaly_probas")

    def _open(self, source: str, given: DataFrame, replace: bool) -> None:
        """Choose the folder of this run: that of an equal earlier run, or a new one.

        ``source`` names the first stage and ``given`` is its content, which is only counted
        when an earlier run has stored that stage.
        """
        record = json.dumps({"types": self.id_types, "source": source, **asdict(self.params)}, sort_keys=True)
        earlier = self._earlier()
        if earlier:
            self._folder = earlier[-1]
            same = read_marker(self.spark, f"{self.out}/_run_{len(earlier) - 1}") == record
            if same and stage_complete(self.spark, self.path(source)):
                schema = NEIGHBOURS_SCHEMA if source == "neighbours" else PROPERTIES_SCHEMA
                same = _fingerprint(self._read(source, schema)) == _fingerprint(given)
            if same:
                return
            if not replace and any(self._finished(f) for f in earlier):
                self._folder = None
                raise OutputExists(
                    f"{self.out} holds scores made with other parameters or input; choose another folder or ask to replace them"
                )
        write_marker(self.spark, f"{self.out}/_run_{len(earlier)}", record)
        self._folder = self._earlier()[-1]

    def folder(self) -> str:
        """Where the tables lie: this run's folder, or else that of the latest finished run."""
        if self._folder:
            return self._folder
        earlier = self._earlier()
        return next((f for f in reversed(earlier) if self._finished(f)), earlier[-1] if earlier else self.out)

    def path(self, stage: str) -> str:
        names = {
            "neighbours": "neighbours_number",
            "properties": "properties",
            "scaler": "scaler",
            "model": "model",
            "scores": "anomaly_probas",
        }
        return f"{self.folder()}/{names[stage]}"

    def _read(self, stage: str, schema: T.StructType) -> DataFrame:
        return self._read_path(self.path(stage), schema)

    def _read_path(self, path: str, schema: T.StructType) -> DataFrame:
        folder = stage_folder(self.spark, path)
        if folder is None:
            raise RuntimeError(f"stage output {path} is not complete")
        # The type is a partition folder, which Spark appends last; restore the schema order.
        return self.spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())

    def _stage(self, stage: str, build, stop_after: str | None) -> None:
        if not stage_complete(self.spark, self.path(stage)):
            write_stage(build(), self.path(stage), partition_by=["id_type"])
        if stop_after == stage:
            raise StopRun(stage)

    def neighbours(self) -> DataFrame:
        return self._read("neighbours", NEIGHBOURS_SCHEMA)

    def properties(self) -> DataFrame:
        return self._read("properties", PROPERTIES_SCHEMA)

    def training(self) -> DataFrame:
        """The training sample: a seeded draw from the complete rows of the properties."""
        p = self.params
        return training_sample(self.properties(), p.training_sample_rate, p.seed)

    def scaler(self) -> dict | None:
        if not self.params.with_scaling:
            return None
        schema = T.StructType(
            [
                T.StructField("id_type", T.StringType()),
                T.StructField("feature", T.StringType()),
                T.StructField("rows", T.LongType()),
                T.StructField("mean", T.DoubleType()),
                T.StructField("stddev", T.DoubleType()),
            ]
        )
        return scaler_stats(self._read("scaler", schema), "id_type")

    def model_inputs(self, df: DataFrame) -> DataFrame:
        """Features as the model sees them (standardised when the run scales)."""
        stats = self.scaler()
        return df if stats is None else scaler_apply(df, stats, group_col="id_type")

    def forests(self) -> ForestSet:
        schema = T.StructType([T.StructField("id_type", T.StringType())] + NODE_SCHEMA.fields)
        return ForestSet.from_node_table(self._read("model", schema), "id_type")

    def run(self, edges: DataFrame, stop_after: str | None = None, replace: bool = False) -> DataFrame:
        """Run (or resume) every stage from the edges and return the scores table.

        Fails with :class:`OutputExists` when the folder holds scores of another run, unless
        ``replace`` is set.
        """
        counts = count_neighbours_of_types(edges, self.id_types)
        self._open("neighbours", counts, replace)
        self._stage("neighbours", lambda: counts, stop_after)
        self._stage(
            "properties",
            lambda: properties_from_neighbours(self.neighbours()).select(*PROPERTY_COLUMNS),
            stop_after,
        )
        return self._model_and_scores(stop_after)

    def run_from_properties(
        self, properties: DataFrame, stop_after: str | None = None, replace: bool = False
    ) -> DataFrame:
        """Start at the feature stage from a ready properties table (rows of ``id_types``)."""
        own = properties.where(F.col("id_type").isin(*self.id_types)).select(*PROPERTY_COLUMNS)
        self._open("properties", own, replace)
        self._stage("properties", lambda: own, stop_after)
        return self._model_and_scores(stop_after)

    def _model_and_scores(self, stop_after: str | None) -> DataFrame:
        p = self.params
        if p.with_scaling:
            self._stage("scaler", lambda: scaler_fit(self.training(), group_col="id_type"), stop_after)

        def fit() -> DataFrame:
            nodes = fit_forest_nodes(
                self.model_inputs(self.training()),
                trees=p.trees,
                max_samples=p.max_samples,
                seed=p.seed,
                features=FEATURES,
                group_col="id_type",
                group_values=self.id_types,
            )
            return nodes

        if not stage_complete(self.spark, self.path("model")):
            self._check_training()
        self._stage("model", fit, stop_after)
        forests = self.forests()

        def score() -> DataFrame:
            # Training membership is the same row hash as the sample, recorded in this pass so
            # reports over training scores need no second scoring pass.
            props = self.properties()
            flagged = props.withColumn(
                "in_training", training_flag(props.columns, p.training_sample_rate, p.seed)
            )
            scored = forests.score(self.model_inputs(flagged))
            return scored.select("id", "id_type", "anomaly_proba", "in_training")

        self._stage("scores", score, stop_after)
        return self.scores()

    def scores(self) -> DataFrame:
        return self._read("scores", _SCORES_STAGE_SCHEMA).select(*SCORES_SCHEMA.fieldNames())

    def _check_training(self) -> None:
        """Fail before a model is stored when no row, or none of a scorable type, is left to train on."""
        def types(rows: DataFrame) -> set[str]:
            return {r["id_type"] for r in rows.select("id_type").distinct().collect()}

        fitted = types(self.training())
        if fitted >= set(self.id_types):
            return
        missing = sorted(types(self.properties().where(complete_features())) - fitted)
        if missing or not fitted:
            raise EmptyTrainingSample(
                f"the training sample is empty for id type(s) {missing or sorted(self.id_types)}; raise "
                "training_sample_rate or provide more rows"
            )

    def training_scores(self) -> DataFrame:
        """Scores of the training-sample rows."""
        return (
            self._read("scores", _SCORES_STAGE_SCHEMA)
            .where(F.col("in_training"))
            .select(*SCORES_SCHEMA.fieldNames())
        )


def _fingerprint(df: DataFrame) -> tuple:
    """Tells whether two tables of counts hold the same rows, in any order; features aren't read."""
    keys = [c for c in df.columns if c not in SPELLING_FEATURES]
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*keys).cast("decimal(38,0)"))).first())


def export_csv(run: "ScoreRun", folder: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write the run's neighbours, properties and scores tables of each type as CSV files
    named ``neighbours_number_<type>.csv``, ``properties_<type>.csv`` and
    ``anomaly_probas_<type>.csv``, columns in the declared order."""
    from idsift.sources.text import write_csv

    tables = [
        ("neighbours_number", run.neighbours(), NEIGHBOURS_SCHEMA.fieldNames()),
        ("properties", run.properties(), PROPERTIES_SCHEMA.fieldNames()),
        ("anomaly_probas", run.scores(), SCORES_SCHEMA.fieldNames()),
    ]
    for id_type in run.id_types:
        for name, df, cols in tables:
            part = df.where(F.col("id_type") == F.lit(id_type))
            write_csv(part, f"{folder}/{name}_{id_type}.csv", columns=cols, header=header, mode=mode)
