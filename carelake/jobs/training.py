"""Train the gap-closure classifier and score current care gaps."""

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, avg, col, collect_list, count, lit, struct

from carelake.jobs.layout import SCORES
from carelake.jobs.predictions import export_name, export_predictions, read_predictions
from carelake.ml.classifier import (
    DEFAULT_BOOSTING,
    BoostingParams,
    GapClassifier,
    format_published_scores,
    cross_validate,
    fit_classifier,
)
from carelake.ml.features import LABEL, build_current_gap_features, select_training_rows
from carelake.ml.metrics import FLAG_THRESHOLD, compute_score_metrics
from carelake.ml.split import stratified_split
from carelake.models import ClinicalModels
from carelake.operators.gaps import GAP_KEY
from carelake.operators.keyed import upsert
from carelake.operators.scores import SCORE_COLUMNS
from carelake.session import map_concurrently, materialize
from carelake.settings import RunSettings
from carelake.sources.csv_files import read_csv_strictly
from carelake.sources.lake import Transaction
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import read_parquet

log = logging.getLogger(__name__)

OUTCOME_FORMATS = ("parquet", "csv", "table")


def classifier_name(run_date: date) -> str:
    return f"classifiers/gap_closure_{run_date:%Y%m%d}"


def metrics_name(run_date: date) -> str:
    return f"exports/gap_closure_metrics_{run_date:%Y%m%d}"


def record_name(run_date: date) -> str:
    return f"exports/gap_closure_training_{run_date:%Y%m%d}"


def read_training_rows(
    spark: SparkSession, source: str, kind: str = "parquet"
) -> DataFrame:
    """Read labelled, confirmed gaps from Parquet files, CSV files or a catalog table.

    A CSV value that does not match the schema is an error, as its row would be silently dropped.
    """
    if kind == "parquet":
        outcomes = read_parquet(spark, source, "gap_outcomes")
    elif kind == "csv":
        outcomes = read_csv_strictly(spark, source, SCHEMAS["gap_outcomes"])
    elif kind == "table":
        outcomes = spark.table(source)
    else:
        raise ValueError(f"kind must be one of {OUTCOME_FORMATS}, not {kind!r}")
    labelled_df = select_training_rows(outcomes)
    n_rows, prevalence = labelled_df.agg(count("*"), avg(LABEL)).first()
    log.info(
        "%d labelled gaps, of which %.1f%% were closed", n_rows, 100 * (prevalence or 0)
    )
    return labelled_df


@dataclass(frozen=True)
class TrainingRun:
    """A fitted classifier, its scores for all labelled gaps, and one row of holdout metrics.

    ``record`` is one row of cross-validation and holdout metrics, or None without cross-validation.
    """

    classifier: GapClassifier
    scores: DataFrame
    metrics: DataFrame
    record: DataFrame | None


def _export_row(transaction: Transaction, name: str, row: DataFrame) -> DataFrame:
    """Export a single row as a JSON object, then read it back and return it."""
    folder = transaction.export(
        name, row.coalesce(1).write.option("ignoreNullFields", False).json
    )
    saved_df = materialize(transaction.spark.read.schema(row.schema).json(folder))
    log.info("Saved %s: %s", name, saved_df.first().asDict())
    return saved_df


def _build_training_record(
    folds: DataFrame, metrics: DataFrame, predictions: DataFrame, run_date: date
) -> DataFrame:
    sorted_folds = array_sort(collect_list(struct("fold", "roc_auc")))
    cv_summary = struct(
        sorted_folds["roc_auc"].alias("fold_aucs"),
        F.max("mean_auc").alias("cv_mean_auc"),
        F.max("stddev_auc").alias("cv_stddev_auc"),
    )
    return metrics.withColumn("folds", folds.agg(cv_summary).scalar()).select(
        lit(run_date).alias("run_date"),
        "n_rows",
        (col("n_rows") - col("n_test")).alias("n_train"),
        "n_test",
        lit(predictions.count()).cast("bigint").alias("n_predictions"),
        "folds.*",
        col("roc_auc").alias("holdout_auc"),
    )


def _fit_and_publish(
    transaction: Transaction,
    split: DataFrame,
    settings: RunSettings,
    params: BoostingParams,
) -> TrainingRun:
    spark = transaction.spark
    run_date = settings.as_of
    classifier = fit_classifier(split.filter("NOT is_test"), GAP_KEY, params)
    predictions = materialize(
        classifier.predict(split).select(*GAP_KEY, LABEL, "is_test", "score")
    )
    scores = format_published_scores(predictions, settings.run_time)
    transaction.publish(
        classifier_name(run_date), lambda path: classifier.save(spark, path)
    )

    holdout_metrics = compute_score_metrics(predictions.filter("is_test"))
    metrics = holdout_metrics.select(
        lit(predictions.count()).cast("bigint").alias("n_rows"),
        holdout_metrics["n_rows"].alias("n_test"),
        lit(FLAG_THRESHOLD).alias("threshold"),
        *holdout_metrics.drop("n_rows").columns,
    )
    metrics = _export_row(transaction, metrics_name(run_date), metrics)
    export_predictions(transaction, scores, run_date)
    return TrainingRun(classifier, scores, metrics, None)


def train_and_score(
    transaction: Transaction,
    labelled_df: DataFrame,
    settings: RunSettings,
    params: BoostingParams = DEFAULT_BOOSTING,
    with_cross_validation: bool = True,
) -> TrainingRun:
    """Fit and cross-validate on 80% of ``labelled_df``, evaluate on the rest, and score all rows.

    The predictions, metrics and classifier are published under the run date.
    """
    spark = transaction.spark
    run_date = settings.as_of
    split = materialize(stratified_split(labelled_df, GAP_KEY, seed=params.seed))
    fit = partial(_fit_and_publish, transaction, split, settings, params)
    if not with_cross_validation:
        return fit()
    # A classifier uses only one core per ensemble member, so fit the folds concurrently with it.
    validate = partial(cross_validate, split, GAP_KEY, params)
    run, folds = map_concurrently(spark, lambda step: step(), (fit, validate))
    exported_df = read_predictions(spark, transaction.location(export_name(run_date)))
    training_record = _build_training_record(folds, run.metrics, exported_df, run_date)
    return replace(
        run, record=_export_row(transaction, record_name(run_date), training_record)
    )


def score_current_gaps(
    transaction: Transaction, models: ClinicalModels, classifier: GapClassifier
) -> DataFrame:
    """Score the confirmed gaps in the mart and upsert the results into the score table.

    Returns the new scores together with their input features.
    """
    features = build_current_gap_features(models.care_gaps, models.patient_spine)
    scores = materialize(
        format_published_scores(classifier.predict(features), models.settings.run_time)
    )
    merged_df = upsert(transaction.read(SCORES), scores.select(*SCORE_COLUMNS), GAP_KEY)
    transaction.replace(SCORES, merged_df)
    return scores
