"""Data quality queries for the raw tables and models."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carelake.jobs import maintenance, warehouse
from carelake.jobs.checks import CheckReport, run_checks
from carelake.operators import raw_audit
from carelake.operators.keyed import union_all
from carelake.operators.quality import MART_CHECKS, STAGING_CHECKS
from carelake.plans.context import DEFAULT_RUN, create_models, create_scratch_lake
from carelake.session import map_concurrently
from carelake.settings import RunSettings
from carelake.sources.schemas import FACT_TABLES, RAW_TABLES, RawTable
from carelake.sources.tables import read_table


def _audit_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[RawTable],
    audit: Callable[[DataFrame, RawTable], DataFrame],
) -> DataFrame:
    def audit_table(table: RawTable) -> DataFrame:
        findings = audit(read_table(spark, data_dir, table.name), table)
        return findings.select(lit(table.name).alias("table_name"), "*")

    return union_all(map_concurrently(spark, audit_table, tables))


def _check_staging(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> CheckReport:
    with create_scratch_lake(spark).transaction() as transaction:
        return run_checks(
            transaction, create_models(spark, data_dir, settings), STAGING_CHECKS
        )


def staging_quality_checks(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the result of each data quality check on the staging models."""
    return _check_staging(spark, data_dir, settings).results


def stored_quality_failures(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the stored staging check failures, each traceable to its source record."""
    return _check_staging(spark, data_dir, settings).failures


def mart_quality_checks(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Build the spine and marts in a scratch lake and return their quality check results."""
    with create_scratch_lake(spark, data_dir).transaction() as transaction:
        models = warehouse.build_tables(
            transaction, settings, (warehouse.SPINE, *warehouse.MARTS)
        )
        return run_checks(transaction, models, MART_CHECKS).results


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw fact rows rejected by staging, grouped by reason and value."""
    with create_scratch_lake(spark, data_dir).transaction() as transaction:
        return maintenance.quarantine_rejects(transaction)


def time_text_audit(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Audit clinical timestamp columns for missing, unparseable, partial and future values."""

    def audit(raw_df: DataFrame, table: RawTable) -> DataFrame:
        return raw_audit.time_text_audit(raw_df, table, settings.as_of)

    return _audit_tables(spark, data_dir, RAW_TABLES, audit)


def raw_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate resource ids in each raw table."""
    return _audit_tables(spark, data_dir, RAW_TABLES, raw_audit.duplicate_ids)


def raw_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient ids in the fact tables that have no matching patient record."""
    patients = read_table(spark, data_dir, "raw_patients")

    def audit(raw_df: DataFrame, table: RawTable) -> DataFrame:
        return raw_audit.find_orphan_charts(raw_df, table, patients)

    return _audit_tables(spark, data_dir, FACT_TABLES, audit)


def undated_finished_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished encounters with no valid start time. An empty result means the check passes."""
    return raw_audit.find_undated_finished_encounters(
        read_table(spark, data_dir, "raw_encounters")
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw table's rows per load date and flag anomalous volumes."""
    return _audit_tables(
        spark, data_dir, RAW_TABLES, lambda df, _: raw_audit.compute_load_volume(df)
    )


def approx_oversized_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient ids that account for roughly 0.5% or more of a fact table's rows."""
    return _audit_tables(
        spark, data_dir, FACT_TABLES, lambda df, _: raw_audit.find_oversized_charts(df)
    )
