"""Validate gap-closure scores and prepare them for upsert into the dashboard's score table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from carelake.functions.text import first_label
from carelake.functions.times import descending_time_key
from carelake.operators.gaps import GAP_KEY
from carelake.operators.keyed import deduplicate_by_key

SCORE_VALUES = ["gap_risk_score", "high_risk_flag", "scored_at"]
SCORE_COLUMNS = [*GAP_KEY, *SCORE_VALUES]


def _validation_error() -> Column:
    """Return a prediction row's first validation error, or null if it is valid."""
    rules = {
        "missing_key": (col("patient_id") != "") & (col("condition_type") != ""),
        "invalid_score": col("gap_risk_score").between(0, 1),
        "invalid_flag": col("high_risk_flag").isin(0, 1),
        "missing_time": col("scored_at").isNotNull(),
    }
    return first_label({error: ~rule.eqNullSafe(True) for error, rule in rules.items()})


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return valid predictions, with ``high_risk_flag`` converted to a boolean."""
    is_high_risk = col("high_risk_flag") == 1
    return predictions.filter(_validation_error().isNull()).withColumn(
        "high_risk_flag", is_high_risk
    )


def filter_invalid_predictions(predictions: DataFrame) -> DataFrame:
    """Return invalid predictions, with the validation error in ``reason``."""
    return predictions.withColumn("reason", _validation_error()).filter(
        col("reason").isNotNull()
    )


def format_predictions(scores: DataFrame) -> DataFrame:
    """Convert scores to the predictions file schema, where ``high_risk_flag`` is 1 or 0."""
    flag = col("high_risk_flag").cast("int")
    return scores.select(*SCORE_COLUMNS).withColumn("high_risk_flag", flag)


def plan_merge(existing_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return each key in ``valid_df`` with its values and ``action``: updated, inserted or conflict.

    Identical rows are deduplicated. Differing rows for the same key are a conflict, because a
    daily file gives no way to tell which is correct.
    """
    score_values = struct(*SCORE_VALUES)
    action = first_label(
        {"conflict": col("lowest") != col("highest"), "updated": col("is_stored")},
        "inserted",
    )
    return (
        valid_df.groupBy(*GAP_KEY)
        .agg(F.min(score_values).alias("lowest"), F.max(score_values).alias("highest"))
        .join(
            existing_df.select(*GAP_KEY, lit(True).alias("is_stored")), GAP_KEY, "left"
        )
        .select(*GAP_KEY, "lowest.*", action.alias("action"))
    )


def newest_run_first() -> list[Column]:
    """Return sort keys that order scores by latest run first, with a null ``run_date`` last."""
    return [
        descending_time_key("run_date"),
        descending_time_key("scored_at"),
        -col("gap_risk_score"),
        ~col("high_risk_flag"),
    ]


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the score from the latest run for each key."""
    return deduplicate_by_key(scores, GAP_KEY, newest_run_first())
