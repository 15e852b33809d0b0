"""Survival analysis of care gap durations, treating open gaps as right-censored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lead,
    lit,
    product,
)

from carelake.operators.gaps import GAP_KEY, gap_days, filter_qualifying_observations
from carelake.settings import RunSettings

_GROUP = ["condition_type", "utilization_tier"]


def compute_overdue_intervals(
    observations: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return each interval in which a measurement was overdue, with ``days_open`` and ``closed``.

    Observations are deduplicated by date first, so each window partition has at most one row per
    calendar day, regardless of chart size.
    """
    effective_date = col("effective_date")
    as_of = lit(settings.as_of)
    gap_start = date_add(effective_date, gap_days(settings))
    next_date = col("following")
    return (
        filter_qualifying_observations(observations)
        .filter(effective_date <= as_of)
        .select(*GAP_KEY, effective_date)
        .distinct()
        .withColumn(
            "following",
            lead(effective_date).over(
                Window.partitionBy(*GAP_KEY).orderBy(effective_date)
            ),
        )
        .filter((gap_start <= as_of) & (next_date.isNull() | (next_date > gap_start)))
        .select(
            *GAP_KEY,
            datediff(coalesce(next_date, as_of), gap_start).alias("days_open"),
            next_date.isNotNull().alias("closed"),
        )
    )


def compute_persistence_curves(
    intervals: DataFrame, gaps: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Compute Kaplan-Meier survival curves of overdue intervals by condition and tier."""
    duration_window = Window.partitionBy(*_GROUP).orderBy("days_open")
    at_risk_frame = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    survival_factor = 1 - col("n_closed") / col("n_at_risk")
    return (
        intervals.join(gaps, GAP_KEY, "left_semi")
        .join(utilization.select("patient_id", "utilization_tier"), "patient_id")
        .groupBy(*_GROUP, "days_open")
        .agg(count("*").alias("spells"), count_if("closed").alias("n_closed"))
        .select(
            *_GROUP,
            "days_open",
            F.sum("spells").over(at_risk_frame).alias("n_at_risk"),
            "n_closed",
            (col("spells") - col("n_closed")).alias("n_censored"),
        )
        .withColumn("share_still_open", product(survival_factor).over(duration_window))
    )
