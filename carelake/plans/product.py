"""Queries for product events."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from carelake.jobs import tracking
from carelake.operators import events, usage
from carelake.plans.context import DEFAULT_RUN, create_models, create_scratch_lake
from carelake.settings import RunSettings
from carelake.sources.tables import create_literal_df, read_table

DEMO_CUSTOMER = "cx_demo"


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_events")


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each event is registered and list its missing required properties."""
    return events.validate_events(_read_events(spark, data_dir))


def event_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the required properties that senders omit or leave null."""
    return events.count_schema_violations(_read_events(spark, data_dir))


def track_events(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Write registered events and return them with sender and tracking metadata."""
    with create_scratch_lake(spark).transaction() as transaction:
        tracked = tracking.track_events(
            transaction, _read_events(spark, data_dir), settings.run_time
        )
    return tracked.drop("missing", "occurred_at", "received_at")


def track_events_strict(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Run strict tracking and report whether each sender's hourly batches were accepted."""
    lake = create_scratch_lake(spark)
    with suppress(tracking.BatchesRejectedError):
        tracking.track_events_strictly(
            lake, _read_events(spark, data_dir), settings.run_time
        )
    return tracking.batch_report(lake)


def strict_tracking_recovery(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Run strict tracking, retry valid events from rejected batches and report both attempts."""
    lake = create_scratch_lake(spark)
    raw_events = _read_events(spark, data_dir)

    def run_attempt(attempt_number: int, batch: DataFrame) -> dict:
        outcome = {"attempt": attempt_number, "failed": False}
        try:
            tracking.track_events_strictly(lake, batch, settings.run_time)
        except tracking.BatchesRejectedError as error:
            outcome |= {
                "failed": True,
                "event_id": error.event_id,
                "missing": error.missing,
            }
        return outcome | {"n_stored": lake.read(tracking.TRACKED_EVENTS).count()}

    outcomes = [run_attempt(1, raw_events)]
    outcomes.append(
        run_attempt(
            2,
            events.select_retryable_events(
                raw_events, tracking.get_latest_validation_results(lake)
            ),
        )
    )
    counts = {
        "n_events": F.sum("n_events"),
        "n_batches": F.count("*"),
        "n_refused_batches": count_if(~col("accepted")),
    }
    totals = [count.alias(name) for name, count in counts.items()]
    schema = "attempt int, failed boolean, event_id bigint, missing array<string>, n_stored bigint"
    return (
        create_literal_df(spark, outcomes, schema)
        .join(
            lake.read(tracking.BATCH_VALIDATION_RESULTS)
            .groupBy("attempt")
            .agg(*totals),
            "attempt",
            "left",
        )
        .select(
            "attempt",
            "failed",
            col("event_id").alias("first_bad_event_id"),
            col("missing").alias("first_bad_missing"),
            *[zeroifnull(name).alias(name) for name in counts],
            "n_stored",
        )
    )


def emit_care_gap_events(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_RUN,
    customer_id: str = DEMO_CUSTOMER,
) -> DataFrame:
    """Emit events for the open care gaps flagged by the model."""
    models = create_models(spark, data_dir, settings)
    scores = models.read("stored_scores")
    with create_scratch_lake(spark).transaction() as transaction:
        return tracking.emit_care_gap_events(
            transaction, models.care_gaps, scores, customer_id, settings.run_time
        )


def customer_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage metrics by customer and day."""
    return usage.customer_usage_daily(_read_events(spark, data_dir))


def retrieval_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retrieved records that progress to consolidation and then to a flagged gap."""
    return usage.compute_retrieval_funnel(_read_events(spark, data_dir))


def approx_api_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per event name, by customer and overall."""
    return usage.compute_latency_percentiles(_read_events(spark, data_dir))
