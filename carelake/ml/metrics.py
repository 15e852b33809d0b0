"""Exact evaluation metrics for scores against known outcomes.

Rows are first aggregated by distinct score, and the threshold sweep is a distributed running sum,
so scores need no binning regardless of their cardinality.
"""

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from carelake.functions.ratios import WIDE_INTEGER, rounded_ratio
from carelake.ml.features import LABEL
from carelake.operators.gaps import GAP_KEY
from carelake.operators.ordered import running_sum, with_running_aggregates
from carelake.session import materialize
from carelake.sources.tables import create_literal_df

# A gap is flagged when its probability of closing is at or above this threshold.
FLAG_THRESHOLD = 0.65

_DIGITS = 4


def join_outcomes_with_scores(labelled: DataFrame, scores: DataFrame) -> DataFrame:
    """Join labelled gaps to their stored scores as ``score``, keeping only scores in [0, 1]."""
    valid_scores = scores.filter(col("gap_risk_score").between(0, 1))
    return labelled.join(valid_scores, GAP_KEY).select(
        "condition_type", LABEL, col("gap_risk_score").alias("score")
    )


def count_labels_by_score(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``."""
    return scored.groupBy(*group_cols, "score").agg(
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    )


def _sweep_thresholds(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count true positives (``hits``) and false positives (``alarms``) at or above each score."""
    cum_sums = {
        "hits": running_sum(col("positives")),
        "alarms": running_sum(col("negatives")),
    }
    return with_running_aggregates(
        count_labels_by_score(scored, group_cols), group_cols, [desc("score")], cum_sums
    )


def _count_auc_pairs() -> tuple[Column, Column]:
    """Return aggregates for the concordant and total positive-negative pair counts, both doubled.

    A tie counts as half a pair, so doubling keeps the counts as integers.
    """
    negatives = col("negatives").cast(WIDE_INTEGER)
    concordant_pairs = F.sum(negatives * (col("hits") * 2 - col("positives")))
    return concordant_pairs, F.sum(negatives) * F.sum("positives") * 2


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the unrounded ROC-AUC per group."""
    concordant_pairs, total_pairs = _count_auc_pairs()
    auc = try_divide(concordant_pairs.cast("double"), total_pairs.cast("double"))
    return (
        _sweep_thresholds(scored, group_cols)
        .groupBy(*group_cols)
        .agg(auc.alias("roc_auc"))
    )


def compute_score_metrics(
    scored: DataFrame, group_cols: Sequence[str] = (), threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Compute per-group ROC-AUC and average precision, and precision/recall/F1 at ``threshold``."""

    def sum_flagged(count_col: str) -> Column:
        return F.sum(when(col("score") >= threshold, col(count_col)).otherwise(0))

    def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
        return zeroifnull(rounded_ratio(numerator, denominator, _DIGITS))

    positives = F.sum("positives")
    n_rows = zeroifnull(positives + F.sum("negatives"))
    tp = sum_flagged("positives")
    n_flagged = sum_flagged("positives") + sum_flagged("negatives")
    precision_at_score = try_divide("hits", col("hits") + col("alarms"))
    average_precision = try_divide(
        F.sum(col("positives") * precision_at_score), positives
    )
    return (
        _sweep_thresholds(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            n_rows.alias("n_rows"),
            rounded_ratio(positives, n_rows, _DIGITS).alias("prevalence"),
            rounded_ratio(*_count_auc_pairs(), _DIGITS).alias("roc_auc"),
            F.round(average_precision, _DIGITS).alias("average_precision"),
            ratio_or_zero(tp, n_flagged).alias("precision_at_threshold"),
            ratio_or_zero(tp, positives).alias("recall_at_threshold"),
            ratio_or_zero(tp * 2, n_flagged + positives).alias("f1_at_threshold"),
        )
    )


def compute_metrics_by_condition(scored: DataFrame) -> DataFrame:
    """Run ``compute_score_metrics`` per condition type, plus an overall row with a null type."""
    exploded = scored.withColumn(
        "condition_type", explode(array("condition_type", lit(None)))
    )
    # An unlabelled row affects no metric, but guarantees an overall row even for empty input.
    placeholder = create_literal_df(
        scored.sparkSession, [{"score": 0.0}], "score double"
    )
    return compute_score_metrics(
        exploded.unionByName(placeholder, allowMissingColumns=True), ["condition_type"]
    )


def compute_threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall at every distinct score."""
    tp, fp = col("hits"), col("alarms")
    return _sweep_thresholds(scored, ()).select(
        col("score").alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        (col("hits_overall") - tp).alias("false_negatives"),
        (col("alarms_overall") - fp).alias("true_negatives"),
        (tp / (tp + fp)).alias("precision"),
        zeroifnull(try_divide(tp, "hits_overall")).alias("recall"),
    )


def fit_calibration(label_counts: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of the positive rate on ``score``, weighted by row count."""
    n_rows = col("positives") + col("negatives")
    points = label_counts.select(
        "score",
        (col("positives") / n_rows).alias("rate"),
        n_rows.cast("double").alias("weight"),
    )
    return IsotonicRegression(
        featuresCol="score", labelCol="rate", weightCol="weight"
    ).fit(points)


def build_calibration_table(scored: DataFrame) -> DataFrame:
    """Return each distinct score with its outcome counts and calibrated probability."""
    label_counts = materialize(count_labels_by_score(scored))
    return (
        fit_calibration(label_counts)
        .transform(label_counts)
        .select(
            col("score").alias("gap_risk_score"),
            (col("positives") + col("negatives")).alias("n_rows"),
            col("positives").alias("n_closed"),
            col("prediction").alias("calibrated_score"),
        )
    )
