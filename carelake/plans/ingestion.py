"""Queries for FHIR bundles received from the health information exchange."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from carelake.jobs.ingest import ingest, preview_load
from carelake.operators import bundles
from carelake.operators.flatten import flatten, filter_by_date_range
from carelake.plans.context import DEFAULT_RUN, create_scratch_lake
from carelake.settings import RunSettings
from carelake.sources import schemas
from carelake.sources.tables import read_table

_RESOURCE_COLUMNS = ("bundle_id", "entry_index", "resource_type", "resource_id")


def _read_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundles.explode_bundles(read_table(spark, data_dir, "fhir_bundles"))


def _read_requested_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundles.filter_requested_bundles(
        read_table(spark, data_dir, "fhir_bundles"),
        read_table(spark, data_dir, "patient_requests"),
    )


def explode_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid bundles into one row per supported resource, with its JSON."""
    resources = _read_resources(spark, data_dir)
    resource_id = bundles.extract_resource_id(resources["resource_json"])
    return resources.withColumn("resource_id", resource_id).select(
        *_RESOURCE_COLUMNS, "resource_json"
    )


def flatten_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Patient resources into columns."""
    return flatten(_read_resources(spark, data_dir), schemas.PATIENTS)


def flatten_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Condition resources into columns."""
    return flatten(_read_resources(spark, data_dir), schemas.CONDITIONS)


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Observation resources into columns."""
    return flatten(_read_resources(spark, data_dir), schemas.OBSERVATIONS)


def flatten_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten Encounter resources into columns."""
    return flatten(_read_resources(spark, data_dir), schemas.ENCOUNTERS)


def flatten_medication_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten MedicationRequest resources into columns."""
    return flatten(_read_resources(spark, data_dir), schemas.MEDICATION_REQUESTS)


def ingest_date_range(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the resources that a load from the lookback start through yesterday would include."""
    yesterday = settings.as_of - timedelta(days=1)
    resources = filter_by_date_range(
        _read_resources(spark, data_dir), settings.lookback_start, yesterday
    )
    return resources.select(*_RESOURCE_COLUMNS, "patient_id", "clinical_date")


def bundle_consolidation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duplication statistics for each valid bundle."""
    return bundles.compute_consolidation_stats(
        read_table(spark, data_dir, "fhir_bundles")
    )


def skipped_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bundles that cannot be loaded, with the reason, so they can be requested again."""
    parsed_bundles = bundles.parse_bundles(read_table(spark, data_dir, "fhir_bundles"))
    return bundles.find_skipped_bundles(parsed_bundles)


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-bundle results of loading the requested patients."""
    return preview_load(_read_requested_bundles(spark, data_dir))


def export_resources_json(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Export the requested patients' resources as JSON files and read them back."""
    requested_bundles = _read_requested_bundles(spark, data_dir)
    with create_scratch_lake(spark).transaction() as transaction:
        return ingest(transaction, requested_bundles, settings.run_time, output="json")
