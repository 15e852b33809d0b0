"""Onboard resource types beyond the five standard ones into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from carelake.jobs import warehouse
from carelake.jobs.checks import run_checks
from carelake.jobs.ingest import append_to_raw_tables
from carelake.jobs.layout import ADDED_TYPES, added_tables
from carelake.operators.keyed import union_all
from carelake.operators.quality import build_resource_checks
from carelake.settings import RunSettings
from carelake.sources.lake import Lake
from carelake.sources.schemas import RawTable, build_extra_raw_table

FAILURES = "quality/added_type_failures"

_FAILURE_COUNTS = {
    "not_null": "n_null_ids",
    "unique": "n_repeated_ids",
    "relationships": "n_orphan_rows",
}


def onboard(
    lake: Lake,
    bundles: DataFrame,
    resource_types: Sequence[str],
    settings: RunSettings,
    prefix: str = warehouse.DEFAULT_PREFIX,
) -> DataFrame:
    """Add a raw table, a staging view, three quality checks and a spine count column per type.

    New types are backfilled from ``bundles`` and included in every later load and build. Types
    already in the lake are not reloaded. Check failures are stored and do not fail the job. Returns
    one row of counts per type.
    """
    tables = [build_extra_raw_table(name) for name in dict.fromkeys(resource_types)]
    with lake.transaction() as transaction:
        existing_tables = added_tables(transaction)
        if new_tables := [table for table in tables if table not in existing_tables]:
            append_to_raw_tables(
                transaction, bundles, settings.run_time, tables=new_tables
            )
            transaction.mark(
                ADDED_TYPES,
                [table.resource_type for table in existing_tables + new_tables],
            )
        models = warehouse.build_tables(transaction, settings, [warehouse.SPINE])
        checks = [
            check
            for table in tables
            for check in build_resource_checks(table.staged_name)
        ]
        failures = run_checks(transaction, models, checks, FAILURES).failures
    warehouse.register_models(lake, settings, prefix)

    def build_report(table: RawTable) -> DataFrame:
        staged_df = lake.spark.table(
            f"{prefix}_{warehouse.STAGING}.{table.staged_name}"
        )
        table_failures = failures.filter(col("model") == table.staged_name)
        count_col = col(table.count_column)
        return models.patient_spine.agg(
            zeroifnull(F.sum(count_col)).alias("n_spine_resources"),
            count_if(count_col > 0).alias("n_spine_patients"),
        ).select(
            lit(table.resource_type).alias("resource_type"),
            staged_df.agg(count("*")).scalar().alias("n_rows"),
            *[
                table_failures.agg(count_if(col("check_name") == check_name))
                .scalar()
                .alias(alias)
                for check_name, alias in _FAILURE_COUNTS.items()
            ],
            "*",
        )

    return union_all(map(build_report, tables))
