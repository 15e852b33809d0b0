"""Queries that run the warehouse's scheduled jobs and return their reports."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from carelake.jobs import maintenance, onboarding, spine_refresh, warehouse
from carelake.jobs.daily import DailyRefresh
from carelake.jobs.ingest import append_to_raw_tables
from carelake.operators.bundles import filter_requested_bundles
from carelake.operators.keyed import union_all
from carelake.plans.context import DEFAULT_RUN, create_scratch_lake
from carelake.settings import RunSettings
from carelake.sources.lake import Lake
from carelake.sources.tables import make_table_reader, create_literal_df, read_table

ADDITIONAL_RESOURCE_TYPES = (
    "Procedure",
    "Immunization",
    "AllergyIntolerance",
    "DiagnosticReport",
)

# Column summed as a control total to detect content changes in each materialized model.
_CONTROL_COLUMNS = {
    warehouse.DIAGNOSES: "source_hie_count",
    warehouse.SPINE: "n_encounters_total",
    warehouse.CARE_GAPS: "days_since_gap_obs",
    warehouse.UTILIZATION: "ed_visits_12mo",
    warehouse.POPULATION_HEALTH: "patients_with_open_gap",
}


def _catalog_prefix(lake: Lake) -> str:
    """Return a catalog prefix that isolates this scratch lake from others and real warehouses."""
    return f"carelake_scratch_{lake.root[-12:]}"


def _load_requested_bundles(lake: Lake, data_dir: str, settings: RunSettings) -> None:
    read = make_table_reader(lake.spark, data_dir)
    requested_bundles = filter_requested_bundles(
        read("fhir_bundles"), read("patient_requests")
    )
    with lake.transaction() as transaction:
        append_to_raw_tables(transaction, requested_bundles, settings.run_time)


def _create_daily_refresh(
    lake: Lake, data_dir: str, settings: RunSettings, waive_checks: bool = False
) -> DailyRefresh:
    return DailyRefresh(
        lake,
        read_table(lake.spark, data_dir, "fhir_bundles"),
        read_table(lake.spark, data_dir, "gap_outcomes"),
        settings,
        waive_checks,
        catalog_prefix=_catalog_prefix(lake),
    )


def daily_refresh_run(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Run the daily job and report each step's status. Failed checks stop it before scoring."""
    return _create_daily_refresh(
        create_scratch_lake(spark, data_dir), data_dir, settings
    ).run()


def daily_refresh_resume(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Stop the daily job after ingestion, resume it with checks waived and return its report."""
    lake = create_scratch_lake(spark, data_dir)
    _create_daily_refresh(lake, data_dir, settings).run(stop_after="ingest")
    reopened_lake = Lake(spark, lake.root)
    return _create_daily_refresh(
        reopened_lake, data_dir, settings, waive_checks=True
    ).run()


def build_warehouse(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Run a full build and return row and patient counts for all ten models."""
    lake = create_scratch_lake(spark, data_dir)
    return warehouse.build_warehouse(lake, settings, prefix=_catalog_prefix(lake))


def publish_warehouse(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Report all ten model sizes from a new session after a build and after a subsequent load."""
    lake = create_scratch_lake(spark, data_dir)

    def collect_model_sizes(phase: str) -> list[dict]:
        sizes = warehouse.model_sizes(spark.newSession(), _catalog_prefix(lake))
        return [{"moment": phase, **row.asDict()} for row in sizes.collect()]

    warehouse.build_warehouse(lake, settings, prefix=_catalog_prefix(lake))
    sizes_after_build = collect_model_sizes("after_build")
    _load_requested_bundles(lake, data_dir, settings)
    schema = (
        "moment string, model string, layer string, n_rows bigint, n_patients bigint"
    )
    return create_literal_df(
        spark, sizes_after_build + collect_model_sizes("after_load"), schema
    )


def build_selected_models(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_RUN,
    selections: Sequence[Sequence[str]] = (
        ("clinical",),
        ("utilization_mart", "intermediate", "patient_spine"),
    ),
) -> DataFrame:
    """Run a full build and a load, then report on materialized models after each partial build."""
    lake = create_scratch_lake(spark, data_dir)
    warehouse.build_warehouse(lake, settings, prefix=_catalog_prefix(lake))
    _load_requested_bundles(lake, data_dir, settings)
    reports = []
    for run_number, selection in enumerate(selections, start=1):
        previous_paths = lake.folders_in_use()
        warehouse.build_warehouse(lake, settings, selection, _catalog_prefix(lake))
        reports += [
            lake.read(model.lake_name).agg(
                lit(run_number).alias("run_number"),
                lit(model.name).alias("model"),
                lit(lake.location(model.lake_name) not in previous_paths).alias(
                    "rebuilt"
                ),
                count("*").alias("n_rows"),
                zeroifnull(F.sum(column)).alias("control_total"),
            )
            for model, column in _CONTROL_COLUMNS.items()
        ]
    return union_all(reports)


def onboard_resource_types(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_RUN,
    resource_types: Sequence[str] = ADDITIONAL_RESOURCE_TYPES,
) -> DataFrame:
    """Onboard new resource types and report their row counts, check failures and spine counts."""
    lake = create_scratch_lake(spark, data_dir)
    bundles = read_table(spark, data_dir, "fhir_bundles")
    return onboarding.onboard(
        lake, bundles, resource_types, settings, _catalog_prefix(lake)
    )


def stale_patient_worklist(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """List the patients to fetch in the next run, least recently ingested first."""
    with create_scratch_lake(spark, data_dir).transaction() as transaction:
        return maintenance.write_worklist(transaction, settings.run_time)


def compact_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact raw tables to each resource's latest version and report the remaining fact rows."""
    with create_scratch_lake(spark, data_dir).transaction() as transaction:
        return maintenance.compact_raw_tables(transaction)


def incremental_spine_refresh(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Incrementally refresh a stored spine with the data loaded since the start of yesterday."""
    lake = create_scratch_lake(spark, data_dir)
    yesterday_start = datetime.combine(settings.as_of - timedelta(days=1), time.min)
    with lake.transaction() as transaction:
        spine_refresh.store_spine(transaction, settings, loaded_before=yesterday_start)
    with lake.transaction() as transaction:
        spine = spine_refresh.refresh_spine(transaction, settings)
    return spine.select(
        "patient_id",
        "last_name",
        "age_years",
        "state",
        "urban_rural_classification",
        "n_conditions_total",
        "n_chronic_conditions",
        "has_diabetes_t2",
        "has_hypertension",
        "n_encounters_total",
        "n_ed_visits_12mo",
        "days_since_last_encounter",
        "n_unique_encounter_types",
        "n_active_medications",
        "change",
    )
