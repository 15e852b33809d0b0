"""Queries for care gap history over the past twelve months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.jobs.snapshots import write_gap_snapshots
from carelake.operators import history, persistence
from carelake.plans.context import DEFAULT_RUN, create_models, create_scratch_lake
from carelake.settings import RunSettings


def _labelled_dates(settings: RunSettings) -> list[date]:
    return history.labelled_dates(history.month_starts(settings.as_of), settings.as_of)


def care_gap_monthly_snapshots(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Build snapshots of the gap mart as of the first of each month."""
    models = create_models(spark, data_dir, settings)
    with create_scratch_lake(spark).transaction() as transaction:
        return write_gap_snapshots(
            transaction, models, history.month_starts(settings.as_of)
        )


def care_gap_closure_trend(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Count gaps opened, closed and carried over by month, condition and area."""
    models = create_models(spark, data_dir, settings)
    return history.compute_closure_trend(
        models.gap_timeline(history.month_starts(settings.as_of))
    )


def gap_persistence_curves(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compute the share of gaps still open by days elapsed, condition and ED utilization."""
    models = create_models(spark, data_dir, settings)
    overdue_intervals = persistence.compute_overdue_intervals(
        models.stage_observations, settings
    )
    return persistence.compute_persistence_curves(
        overdue_intervals, models.care_gaps, models.utilization_mart
    )


def gap_closure_labels(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Label each gap in a past snapshot with whether it closed within 30 days."""
    models = create_models(spark, data_dir, settings)
    return history.build_closure_labels(models.gap_timeline(_labelled_dates(settings)))


def point_in_time_features(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Build classifier features and labels for each past snapshot, without data leakage."""
    return create_models(spark, data_dir, settings).point_in_time_features(
        _labelled_dates(settings)
    )
