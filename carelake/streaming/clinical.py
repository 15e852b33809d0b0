"""Streaming jobs for clinical records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from carelake.jobs.ingest import append_to_raw_tables
from carelake.jobs.layout import CHRONIC_CODES
from carelake.jobs.warehouse import stored_models
from carelake.operators import staging
from carelake.operators.diagnoses import DIAGNOSIS_KEY, dedup_conditions
from carelake.operators.gaps import (
    GAP_KEY,
    gap_status_columns,
    filter_qualifying_observations,
)
from carelake.operators.skew import SkewAwareLookup
from carelake.operators.stays import count_readmissions, filter_recent_stays
from carelake.session import materialize
from carelake.settings import RunSettings, utc_now
from carelake.sources.lake import Lake, Transaction, get_distinct_partitions
from carelake.streaming.live_table import LiveTable
from carelake.streaming.runner import build_lake_writer, build_upsert_writer

CURRENT_PATIENTS = LiveTable("live/patients", ["patient_id"])
CURRENT_DIAGNOSES = LiveTable("live/diagnoses", DIAGNOSIS_KEY)
GAP_STATUS = LiveTable("live/gap_status", GAP_KEY)
READMISSIONS = LiveTable("live/readmissions", ["patient_id"])
TRACKED_GAPS = "live/tracked_gaps"
STAY_HISTORY = "live/stay_history"

# Lake marker that stores the patient bucket count, which must not change once in use.
PATIENT_BUCKETS = "live/patient_buckets"


def _patient_bucket(lake: Lake) -> Column:
    """Return the patient hash bucket, used to prune partitions to the patients in a batch.

    The bucket count is fixed per lake to the number of shuffle partitions at first use.
    """
    with lake.transaction() as transaction:
        default_buckets = int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
        transaction.mark(
            PATIENT_BUCKETS, transaction.marker(PATIENT_BUCKETS, default_buckets)
        )
    return pmod(xxhash64("patient_id"), lit(lake.marker(PATIENT_BUCKETS)))


def _restate_if_date_changed(
    lake: Lake,
    table: LiveTable,
    settings: RunSettings,
    restate: Callable[[DataFrame], DataFrame],
) -> None:
    """Restate ``table`` when a stream restarts with a new as-of date, so all rows use that date."""
    marker = f"as_of/{table.name}"
    as_of = str(settings.as_of)
    with lake.transaction() as transaction:
        if transaction.has(table.name) and transaction.marker(marker) != as_of:
            table.replace(transaction, restate(table.read(transaction)))
        transaction.mark(marker, as_of)


def ingest_bundles(bundles: DataFrame, lake: Lake) -> DataStreamWriter:
    """Append incoming bundles to the raw tables with a UTC ingestion timestamp."""

    def append_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        append_to_raw_tables(transaction, batch_df, utc_now())

    return build_lake_writer(bundles, lake, "raw/bundles", append_batch)


def latest_patients(
    raw_patients: DataFrame, lake: Lake, settings: RunSettings
) -> DataStreamWriter:
    """Maintain each patient's latest record. Streaming state holds one row per patient."""
    age = expr(staging.age_sql(settings))
    _restate_if_date_changed(
        lake, CURRENT_PATIENTS, settings, lambda df: df.withColumn("age_years", age)
    )
    latest_df = staging.get_latest_patients(raw_patients, settings)
    return build_upsert_writer(latest_df, lake, CURRENT_PATIENTS)


def deduplicated_diagnoses(raw_conditions: DataFrame, lake: Lake) -> DataStreamWriter:
    """Deduplicate diagnoses and count their source records. State holds one row per diagnosis."""
    deduplicated_df = dedup_conditions(
        staging.stage_conditions(raw_conditions, lake.read(CHRONIC_CODES))
    )
    return build_upsert_writer(deduplicated_df, lake, CURRENT_DIAGNOSES)


def care_gap_status(
    raw_observations: DataFrame, lake: Lake, settings: RunSettings
) -> DataStreamWriter:
    """Initialize each care gap in the mart as never measured and close it as observations arrive.

    A second source seeds the streaming state with the gaps once, avoiding a lookup in every batch.
    """

    def compute_status(aggregated_df: DataFrame) -> DataFrame:
        last_obs_date = col("last_relevant_obs_date")
        return aggregated_df.select(
            *GAP_KEY,
            last_obs_date,
            *gap_status_columns(last_obs_date, settings.as_of, settings),
            "n_qualifying_rows",
        )

    _restate_if_date_changed(lake, GAP_STATUS, settings, compute_status)
    observed_at = col("effective_datetime")
    aggregations = [
        F.max(observed_at).alias("last_relevant_obs_date"),
        count(observed_at).alias("n_qualifying_rows"),
        # Qualifying observations always have a timestamp, so a null identifies a gap's seed row.
        bool_or(observed_at.isNull()).alias("is_tracked"),
    ]
    if not lake.has(GAP_STATUS.name):
        null_timestamp = lit(None).cast("timestamp_ntz").alias("effective_datetime")
        gaps_df = stored_models(lake, settings).care_gaps.select(
            *GAP_KEY, null_timestamp
        )
        with lake.transaction() as transaction:
            unmeasured_df = (
                transaction.replace(TRACKED_GAPS, gaps_df)
                .groupBy(*GAP_KEY)
                .agg(*aggregations)
            )
            GAP_STATUS.replace(transaction, compute_status(unmeasured_df))

    schema = lake.read(TRACKED_GAPS).schema
    tracked_gaps_df = lake.spark.readStream.schema(schema).parquet(
        lake.location(TRACKED_GAPS)
    )
    observations_df = filter_qualifying_observations(
        staging.stage_observations(raw_observations)
    )
    aggregated_df = (
        observations_df.select(schema.names)
        .union(tracked_gaps_df)
        .groupBy(*GAP_KEY)
        .agg(*aggregations)
    )
    return build_upsert_writer(
        compute_status(aggregated_df.filter("is_tracked")), lake, GAP_STATUS
    )


def readmission_monitor(
    raw_encounters: DataFrame, lake: Lake, settings: RunSettings
) -> DataStreamWriter:
    """Maintain per-patient readmission metrics, handling stays that arrive out of order.

    A late stay can fall between any two existing stays, so the full history is required. It is
    stored in a table because a single heavily skewed patient could overflow per-key state. Each
    batch recomputes only the affected patients and reads only their buckets.
    """
    bucket = _patient_bucket(lake)

    def count_in_lookback(history_df: DataFrame) -> DataFrame:
        return count_readmissions(
            history_df.filter(col("period_start") >= settings.lookback_start)
        )

    def update_readmissions(transaction: Transaction, batch_df: DataFrame) -> None:
        appended_df = transaction.append(STAY_HISTORY, batch_df, bucket)
        affected_patients = SkewAwareLookup(
            appended_df.select("patient_id").distinct(), ["patient_id"]
        )
        history_df = transaction.read(
            STAY_HISTORY, get_distinct_partitions(affected_patients.stored, bucket)
        )
        READMISSIONS.upsert(
            transaction,
            count_in_lookback(materialize(affected_patients.matching(history_df))),
        )

    _restate_if_date_changed(
        lake,
        READMISSIONS,
        settings,
        lambda _: count_in_lookback(lake.read(STAY_HISTORY)),
    )
    stays_df = filter_recent_stays(staging.stage_encounters(raw_encounters, settings))
    return build_lake_writer(stays_df, lake, READMISSIONS.name, update_readmissions)
