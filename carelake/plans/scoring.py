"""Training, scoring and evaluation queries for the gap-closure classifier."""

from pyspark.sql import DataFrame, SparkSession

from carelake.jobs import predictions, training
from carelake.ml import metrics, split
from carelake.ml.backtest import backtest
from carelake.ml.classifier import (
    DEFAULT_BOOSTING,
    BoostingParams,
    GapClassifier,
    format_published_scores,
    cross_validate,
)
from carelake.ml.features import LABEL, FeatureEncoder, select_training_rows
from carelake.operators.gaps import GAP_KEY
from carelake.operators.history import SNAPSHOT_KEY
from carelake.operators.scores import SCORE_VALUES, filter_invalid_predictions
from carelake.plans.context import DEFAULT_RUN, create_models, create_scratch_lake
from carelake.plans.history import point_in_time_features
from carelake.settings import RunSettings, shift_months
from carelake.sources.lake import Lake
from carelake.sources.tables import read_table, table_path

BACKTEST_MONTHS = 3


def _read_labelled_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_training_rows(read_table(spark, data_dir, "gap_outcomes"))


def _read_scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "stored_scores")
    return metrics.join_outcomes_with_scores(
        _read_labelled_gaps(spark, data_dir), scores
    )


def _train(
    lake: Lake,
    data_dir: str,
    settings: RunSettings,
    params: BoostingParams,
    with_cross_validation: bool = False,
) -> training.TrainingRun:
    labelled_df = training.read_training_rows(
        lake.spark, table_path(data_dir, "gap_outcomes")
    )
    with lake.transaction() as transaction:
        return training.train_and_score(
            transaction, labelled_df, settings, params, with_cross_validation
        )


def encode_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap's features as the classifier sees them, with scales from the labelled gaps."""
    encoder = FeatureEncoder.fit(_read_labelled_gaps(spark, data_dir))
    return encoder.encode(read_table(spark, data_dir, "gap_outcomes"), GAP_KEY)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled gap to the holdout set or a cross-validation fold."""
    return split.stratified_split(
        _read_labelled_gaps(spark, data_dir).select(*GAP_KEY, LABEL), GAP_KEY
    )


def train_and_score_gap_model(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_RUN,
    params: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train a classifier and return the closure probability of each labelled gap."""
    return _train(create_scratch_lake(spark), data_dir, settings, params).scores


def gap_model_holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_RUN,
    params: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train a classifier and return its metrics on the 20% holdout set."""
    return _train(create_scratch_lake(spark), data_dir, settings, params).metrics


def gap_model_training_record(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_RUN,
    params: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Return the cross-validation and holdout metrics saved by a full training run."""
    run = _train(
        create_scratch_lake(spark),
        data_dir,
        settings,
        params,
        with_cross_validation=True,
    )
    return run.record


def gap_model_cross_validation(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Compute the classifier's ROC-AUC using five-fold cross-validation."""
    split_df = split.stratified_split(
        _read_labelled_gaps(spark, data_dir), GAP_KEY, seed=params.seed
    )
    return cross_validate(split_df, GAP_KEY, params)


def score_current_gaps(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_RUN,
    params: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train, save and reload a classifier, then score the confirmed gaps as of the run date."""
    lake = create_scratch_lake(spark, data_dir)
    _train(lake, data_dir, settings, params)
    classifier = GapClassifier.load(
        spark, lake.location(training.classifier_name(settings.as_of))
    )
    models = create_models(spark, data_dir, settings)
    with lake.transaction() as transaction:
        scores = training.score_current_gaps(transaction, models, classifier)
    feature_columns = ("age", "days_since_gap_obs", "n_unique_providers_12mo")
    return scores.select(*GAP_KEY, *feature_columns, *SCORE_VALUES)


def gap_model_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_RUN,
    params: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Score the last three months' gaps with a classifier trained on earlier months."""
    test_start = shift_months(settings.as_of.replace(day=1), -BACKTEST_MONTHS)
    predictions_df = backtest(
        point_in_time_features(spark, data_dir, settings), test_start, params
    )
    scores = format_published_scores(predictions_df, settings.run_time)
    return scores.select(*SNAPSHOT_KEY, LABEL, "gap_risk_score", "high_risk_flag")


def stored_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored scores against known outcomes, per condition and overall."""
    return metrics.compute_metrics_by_condition(_read_scored_outcomes(spark, data_dir))


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored scores at each possible classification threshold."""
    return metrics.compute_threshold_curve(_read_scored_outcomes(spark, data_dir))


def isotonic_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored score to a calibrated probability using isotonic regression."""
    return metrics.build_calibration_table(_read_scored_outcomes(spark, data_dir))


def invalid_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prediction rows that a merge would reject as invalid, by run date and reason."""
    invalid_df = filter_invalid_predictions(
        read_table(spark, data_dir, "prediction_drops")
    )
    return (
        invalid_df.groupBy("run_date", "reason")
        .count()
        .withColumnRenamed("count", "n_rows")
    )


def export_ranked_predictions(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Export the stored scores in descending order to date-stamped CSV and read them back."""
    scores = read_table(spark, data_dir, "stored_scores")
    with create_scratch_lake(spark).transaction() as transaction:
        folder = predictions.export_predictions(transaction, scores, settings.as_of)
    return predictions.read_ranked_predictions(spark, folder)
