"""Jobs that fit the outlier model and score identifiers, and reports over the scores."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.jobs import tables
from idsift.operators import explanations, graph, groups, model, properties, reviews, scores
from idsift.operators.forest import EmptyTrainingSample, fit_forest_nodes
from idsift.operators.lookup import unique_requests
from idsift.operators.ranking import with_rank
from idsift.operators.requests import identifier_bursts
from idsift.plans import maintenance
from idsift.plans.scoring import ScoreParams, ScoreRun, StopRun
from idsift.session import new_run_dir, saved
from idsift.types import ALL_TYPES


def _params(**kw) -> ScoreParams:
    return ScoreParams(**{k: v for k, v in kw.items() if v is not None})


def _run(spark: SparkSession, name: str, id_types, output_dir, params: ScoreParams) -> ScoreRun:
    return ScoreRun(spark, output_dir or new_run_dir(spark, name), tuple(id_types), params)


# ---- feature tables -------------------------------------------------------------------


def id_properties(spark: SparkSession, tables_dir: str, id_type: str = "login") -> DataFrame:
    """Properties of one type from the graph: four spelling features and the link count."""
    return properties.id_properties(tables.edges(spark, tables_dir), id_type)


def capped_properties(
    spark: SparkSession, tables_dir: str, id_type: str = "login", max_length: int = 128
) -> DataFrame:
    """As :func:`id_properties`, with NULL spelling features for cleared ids over ``max_length``."""
    return properties.id_properties(tables.edges(spark, tables_dir), id_type, max_length=max_length)


def normalized_properties(spark: SparkSession, tables_dir: str, id_type: str = "idfa") -> DataFrame:
    """Properties of one type keyed by the normalised id (case variants merged)."""
    return properties.normalized_properties(tables.edges(spark, tables_dir), id_type)


def build_properties(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Turn the stored neighbours table into the properties table, row for row, and write it."""
    out = output_dir or new_run_dir(spark, "properties")
    props = properties.properties_from_counts_text(tables.counts(spark, tables_dir))
    props.write.parquet(f"{out}/properties")
    return spark.read.parquet(f"{out}/properties")


def feature_vector(spark: SparkSession, tables_dir: str, id_type: str = "login") -> DataFrame:
    """The five model features of each id of one type as one ordered array."""
    return properties.feature_vector(id_properties(spark, tables_dir, id_type))


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean, min and max of each model feature per known type."""
    props = properties.properties_of_types(tables.edges(spark, tables_dir), ALL_TYPES)
    return properties.feature_summary(props)


def feature_drift(
    spark: SparkSession,
    tables_dir: str,
    cutoff: datetime = datetime(2026, 11, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Per known type and feature: mean before an arrival cutoff, over all rows, and the change."""
    own = tables.edges(spark, tables_dir).where(F.col("id_type").isin(*ALL_TYPES))
    earlier = F.count_if(F.col("ingested_at") < F.lit(cutoff)).cast("double").alias("earlier")
    counts = own.groupBy("id", "id_type").agg(F.count(F.lit(1)).alias("neighbours_number"), earlier)
    # Both sides have the same spellings, which are measured once.
    after = saved(properties.properties_from_neighbours(counts, keep=("earlier",)), "drifting-properties")
    return properties.feature_drift(after.where("earlier > 0").withColumn("neighbours", F.col("earlier")), after)


# ---- model pieces ---------------------------------------------------------------------


def stored_properties(
    spark: SparkSession, tables_dir: str, id_type: str = "login", output_dir: str | None = None
) -> DataFrame:
    """One type's properties written to a stage table and read back.

    Filters on features (completeness, the sample draw) then read stored values instead of
    being pushed below the feature expressions and evaluating them again.
    """
    run = _run(spark, "properties", (id_type,), output_dir, ScoreParams())
    try:
        run.run(tables.edges(spark, tables_dir), stop_after="properties")
    except StopRun:
        pass
    return run.properties()


def training_sample(
    spark: SparkSession, tables_dir: str, id_type: str = "login", rate: float = 0.5, seed: int = 42
) -> DataFrame:
    """The seeded training sample of one type's complete properties rows."""
    return model.training_sample(stored_properties(spark, tables_dir, id_type), rate, seed)


def scaler_fit(
    spark: SparkSession, tables_dir: str, id_type: str = "login", training_sample_rate: float = 1.0, seed: int = 42
) -> DataFrame:
    """Mean and population deviation of each feature over the training rows of one type."""
    return model.scaler_fit(training_sample(spark, tables_dir, id_type, training_sample_rate, seed))


def scaler_apply(
    spark: SparkSession, tables_dir: str, id_type: str = "login", training_sample_rate: float = 1.0, seed: int = 42
) -> DataFrame:
    """Every id of one type with standardised features (training-row statistics)."""
    props = stored_properties(spark, tables_dir, id_type)
    stats = model.scaler_stats(model.scaler_fit(model.training_sample(props, training_sample_rate, seed)))
    if not stats:
        return props
    return model.scaler_apply(props, stats)


def forest_fit(
    spark: SparkSession,
    tables_dir: str,
    id_type: str = "login",
    training_sample_rate: float = 0.5,
    trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
) -> DataFrame:
    """The node table of the forest fitted on one type's training sample."""
    train = training_sample(spark, tables_dir, id_type, training_sample_rate, seed)
    return fit_forest_nodes(train, trees=trees, max_samples=max_samples, seed=seed)


# ---- scoring runs ---------------------------------------------------------------------


def score_ids(
    spark: SparkSession,
    tables_dir: str,
    id_type: str = "login",
    output_dir: str | None = None,
    **params,
) -> DataFrame:
    """Score every source id of one type: writes neighbours, properties, model and scores."""
    run = _run(spark, "score", (id_type,), output_dir, _params(**params))
    return run.run(tables.edges(spark, tables_dir))


def score_with_scaling(
    spark: SparkSession, tables_dir: str, id_type: str = "login", output_dir: str | None = None, **params
) -> DataFrame:
    """As :func:`score_ids` with features standardised on the training sample first."""
    params["with_scaling"] = True
    return score_ids(spark, tables_dir, id_type, output_dir, **params)


def score_all_types(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Score every source id of the four known types, one forest per type."""
    run = _run(spark, "score-all", ALL_TYPES, output_dir, _params(**params))
    return run.run(tables.edges(spark, tables_dir))


def score_from_counts(
    spark: SparkSession, tables_dir: str, id_type: str = "login", output_dir: str | None = None, **params
) -> DataFrame:
    """Score the stored neighbours rows of one type, starting at the feature stage."""
    run = _run(spark, "score-counts", (id_type,), output_dir, _params(**params))
    counts = tables.counts(spark, tables_dir).where(F.col("id_type") == F.lit(id_type))
    return run.run_from_properties(properties.properties_from_counts_text(counts))


def normalized_scores(
    spark: SparkSession, tables_dir: str, id_type: str = "idfa", output_dir: str | None = None, **params
) -> DataFrame:
    """Score device ids of one type keyed by the normalised id, so the case variants of an id
    share one row of features, one link count and one score."""
    run = _run(spark, "score-normalized", (id_type,), output_dir, _params(**params))
    props = properties.normalized_properties(tables.edges(spark, tables_dir), id_type)
    scored = run.run_from_properties(props.withColumnRenamed("normalized", "id"))
    return scored.select(F.col("id").alias("normalized"), "id_type", "anomaly_proba")


def resume_score_run(
    spark: SparkSession,
    tables_dir: str,
    id_type: str = "login",
    output_dir: str | None = None,
    stop_after: str = "model",
    **params,
) -> DataFrame:
    """Run the scoring job, stop it after ``stop_after``, then restart it to completion.

    The restart reuses every stage completed before the stop.
    """
    run = _run(spark, "score-resume", (id_type,), output_dir, _params(**params))
    edges = tables.edges(spark, tables_dir)
    try:
        run.run(edges, stop_after=stop_after)
    except StopRun:
        pass
    return run.run(edges)


def _scored_run(spark, tables_dir, output_dir, params, id_types=ALL_TYPES, name="score-all") -> ScoreRun:
    run = _run(spark, name, id_types, output_dir, _params(**params))
    run.run(tables.edges(spark, tables_dir))
    return run


def preview_scores(
    spark: SparkSession, tables_dir: str, id_type: str = "login", output_dir: str | None = None, **params
) -> DataFrame:
    """The twenty most unusual ids of one type after a scoring run."""
    return scores.preview_scores(score_ids(spark, tables_dir, id_type, output_dir, **params), 20)


def flag_anomalies(
    spark: SparkSession, tables_dir: str, id_type: str = "login", output_dir: str | None = None, **params
) -> DataFrame:
    """Every scored id of one type with the training cutoff and its anomaly flag."""
    run = _scored_run(spark, tables_dir, output_dir, params, (id_type,), "score")
    return scores.flag_anomalies(run.scores(), run.training_scores(), run.params.anomaly_rate)


def contamination_cutoff(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Per type: training rows, the cutoff their scores set, and how many ids it flags."""
    run = _scored_run(spark, tables_dir, output_dir, params)
    return scores.contamination_cutoff(run.scores(), run.training_scores(), run.params.anomaly_rate)


def top_anomalies(
    spark: SparkSession, tables_dir: str, k: int = 100, output_dir: str | None = None, **params
) -> DataFrame:
    """The ``k`` most unusual ids of each type, ranked."""
    return scores.top_anomalies(score_all_types(spark, tables_dir, output_dir, **params), k)


def score_distribution(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Histogram of scores per type in bins of 0.05."""
    return scores.score_distribution(score_all_types(spark, tables_dir, output_dir, **params))


def latest_review_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current label per reviewed identifier, with disagreement."""
    return reviews.latest_review_labels(tables.reviews(spark, tables_dir))


def evaluate_scores(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Per type: how well scores rank reviewed ids (ROC AUC against current labels)."""
    s = score_all_types(spark, tables_dir, output_dir, **params)
    return scores.evaluate_scores(s, latest_review_labels(spark, tables_dir), ALL_TYPES)


def group_cases(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """The groups of identifiers behind one user, ranked by verdicts, anomaly flags and attempts."""
    run = _scored_run(spark, tables_dir, output_dir, params)
    flagged = scores.flag_anomalies(run.scores(), run.training_scores(), run.params.anomaly_rate)
    found = groups.identity_groups(tables.edges(spark, tables_dir))
    return groups.group_cases(found, latest_review_labels(spark, tables_dir), flagged, tables.attempts(spark, tables_dir))


def explain_scores(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Score every id of the graph and say what each feature adds to its score."""
    run = _scored_run(spark, tables_dir, output_dir, params)
    return explanations.explain_scores(run.model_inputs(run.properties()), run.forests())


def all_link_counts(run: ScoreRun, edges: DataFrame) -> DataFrame:
    """Link counts of every type: those the run has stored, and the types that it doesn't score."""
    scored = F.coalesce(F.col("id_type").isin(*run.id_types), F.lit(False))
    return run.neighbours().unionByName(graph.link_counts(edges.where(~scored)))


def score_requests(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Score each distinct request with the forest fitted on the graph for its type."""
    run = _scored_run(spark, tables_dir, output_dir, params)
    reqs = unique_requests(tables.requests(spark, tables_dir), ["request_id", "id", "id_type"])
    # A request of an unscored type still reports its edge rows. Each identifier is scored once.
    feats = properties.with_link_features(reqs.select("id", "id_type").distinct(), all_link_counts(run, tables.edges(spark, tables_dir)))
    model_in = feats.withColumn("link_count", F.col("neighbours")).withColumn("neighbours", F.col("neighbours").cast("double"))
    forests = run.forests()
    scored = forests.score(run.model_inputs(model_in).select("id", "id_type", "link_count", *forests.features))
    scores_by_id = scored.select("id", "id_type", F.col("link_count").alias("neighbours"), "anomaly_proba")
    return properties.attach_to_requests(reqs, scores_by_id).select("request_id", "id", "id_type", "neighbours", "anomaly_proba")


def score_drift(
    spark: SparkSession,
    tables_dir: str,
    id_type: str = "login",
    cutoff: datetime = datetime(2026, 11, 1, tzinfo=timezone.utc),
    threshold: float = 0.05,
    output_dir: str | None = None,
    **params,
) -> DataFrame:
    """How much scores of one type move between a run over the edges that arrived before
    ``cutoff`` and a run over all edges (same seed and parameters)."""
    out = output_dir or new_run_dir(spark, "score-drift")
    edges = tables.edges(spark, tables_dir)
    p = _params(**params)
    before = ScoreRun(spark, f"{out}/before", (id_type,), p).run(edges.where(F.col("ingested_at") < F.lit(cutoff)))
    after = ScoreRun(spark, f"{out}/after", (id_type,), p).run(edges)
    return scores.score_drift(before, after, threshold)


def upsert_scores(
    spark: SparkSession,
    tables_dir: str,
    id_type: str = "login",
    cutoff: datetime = datetime(2026, 11, 1, tzinfo=timezone.utc),
    output_dir: str | None = None,
    **params,
) -> DataFrame:
    """Stored scores from rows before ``cutoff``, merged with a new run for changed keys."""
    out = output_dir or new_run_dir(spark, "score-upsert")
    return maintenance.score_and_merge(
        spark, tables.edges(spark, tables_dir), out, id_type, cutoff, _params(**params)
    )


def repeat_score_run(
    spark: SparkSession,
    tables_dir: str,
    id_type: str = "login",
    cutoff: datetime = datetime(2026, 11, 1, tzinfo=timezone.utc),
    output_dir: str | None = None,
    **params,
) -> DataFrame:
    """Score the rows before ``cutoff``, then all rows into the same folder, replacing the first run.

    Returns each id's link count and score as stored by the second run. The first run is skipped
    when none of its rows can be trained on.
    """
    out = output_dir or new_run_dir(spark, "score-repeat")
    edges = tables.edges(spark, tables_dir)
    try:
        ScoreRun(spark, out, (id_type,), _params(**params)).run(edges.where(F.col("ingested_at") < F.lit(cutoff)))
    except EmptyTrainingSample:
        pass
    run = ScoreRun(spark, out, (id_type,), _params(**params))
    scores, counts = run.run(edges, replace=True), run.neighbours()
    same = scores["id"].eqNullSafe(counts["id"]) & (scores["id_type"] == counts["id_type"])
    return scores.join(counts, same).select(
        scores["id"], scores["id_type"], F.col("neighbours_number").alias("neighbours"), "anomaly_proba"
    )


def burst_scores(spark: SparkSession, tables_dir: str, burst: int = 5, output_dir: str | None = None, **params) -> DataFrame:
    """Rank the identifiers of requests by how machine-like they are: bursts first, then by score."""
    run = _scored_run(spark, tables_dir, output_dir, params)
    links = graph.link_counts(tables.edges(spark, tables_dir))
    active = identifier_bursts(tables.attempts(spark, tables_dir), burst)
    counted = active.select("id", "id_type").join(links, ["id", "id_type"], "left").fillna(0, ["neighbours_number"])
    scored = active.join(run.score(properties.properties_from_neighbours(counted)), ["id", "id_type"])
    order = [(F.col("bursts") > 0).desc(), F.col("anomaly_proba").desc_nulls_last(), F.col("id").asc()]
    ranked = with_rank(scored, "id_type", order)
    return ranked.select("id", "id_type", "requests", "bursts", "peak", "neighbours", "anomaly_proba", "rank")


def review_queue(spark: SparkSession, tables_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Flagged ids that no reviewer has decided on, each with its most unusual feature."""
    run = _scored_run(spark, tables_dir, output_dir, params)
    flagged = scores.flag_anomalies(run.scores(), run.training_scores(), run.params.anomaly_rate)
    return reviews.review_queue(flagged, latest_review_labels(spark, tables_dir), run.properties())


def anomaly_rate_report(
    spark: SparkSession,
    tables_dir: str,
    rates: tuple[float, ...] = (0.01, 0.02, 0.05, 0.1, 0.2),
    output_dir: str | None = None,
    **params,
) -> DataFrame:
    """What each candidate anomaly rate would flag, and how precisely, by reviewers' verdicts."""
    run = _scored_run(spark, tables_dir, output_dir, params)
    return scores.anomaly_rate_report(run.scores(), run.training_scores(), latest_review_labels(spark, tables_dir), rates)


def score_with_saved_model(
    spark: SparkSession,
    tables_dir: str,
    id_type: str = "login",
    cutoff: datetime = datetime(2026, 11, 1, tzinfo=timezone.utc),
    output_dir: str | None = None,
    **params,
) -> DataFrame:
    """Fit and store a model on links that arrived before ``cutoff``; load it to score the ids of later links."""
    out = output_dir or new_run_dir(spark, "score-saved")
    edges = tables.edges(spark, tables_dir)
    try:
        ScoreRun(spark, out, (id_type,), _params(**params)).run(edges.where(F.col("ingested_at") < F.lit(cutoff)), stop_after="model")
    except StopRun:
        pass
    arrived = F.coalesce(F.bool_or(F.col("ingested_at") >= F.lit(cutoff)), F.lit(False)).alias("arrived")
    counts = graph.edges_of_type(edges, id_type).groupBy("id", "id_type").agg(F.count(F.lit(1)).alias("neighbours_number"), arrived)
    return ScoreRun.load(spark, out, id_type).score(properties.properties_from_neighbours(counts.where("arrived")))
