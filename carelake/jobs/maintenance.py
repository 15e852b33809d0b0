"""Lake maintenance: the patient refresh worklist, compaction and the staging quarantine."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carelake.functions.times import read_time
from carelake.jobs.catalog import announce_loads
from carelake.jobs.layout import raw_name
from carelake.jobs.warehouse import APPLIED_LOADS
from carelake.operators.keyed import union_all
from carelake.operators.raw_audit import (
    get_latest_versions,
    count_rejects,
    with_version_counts,
)
from carelake.operators.staging import filter_rejected_rows
from carelake.operators.worklist import (
    PATIENTS_PER_RUN,
    select_stalest_patients,
    find_stale_patients,
)
from carelake.session import map_concurrently, materialize
from carelake.sources.csv_files import write_csv
from carelake.sources.lake import Transaction
from carelake.sources.schemas import FACT_TABLES, PATIENTS, RawTable

log = logging.getLogger(__name__)

SMALL_FOLDER_BYTES = 128 * 1024 * 1024


def worklist_name(now: datetime) -> str:
    return f"worklists/stale_patients_{now:%Y%m%d}"


def write_worklist(
    transaction: Transaction, now: datetime, limit: int = PATIENTS_PER_RUN
) -> DataFrame:
    """Export up to ``limit`` stale patient IDs to a single CSV file and return the worklist."""
    stale_patients = materialize(
        find_stale_patients(transaction.read(raw_name(PATIENTS.name)), now)
    )
    if (backlog := stale_patients.count() - limit) > 0:
        log.warning(
            "%d stale patients exceed the limit of %d and must wait", backlog, limit
        )
    worklist = materialize(select_stalest_patients(stale_patients, limit))
    patient_ids = (
        worklist.coalesce(1).sortWithinPartitions("position").select("patient_id")
    )
    transaction.export(
        worklist_name(now), lambda folder: write_csv(patient_ids, folder)
    )
    return worklist


def merge_small_folders(
    transaction: Transaction, name: str, threshold_bytes: int = SMALL_FOLDER_BYTES
) -> None:
    """Compact the small folders that loads and micro-batches have written to a table."""
    get_size = transaction.lake.files.size
    before = set(transaction.folders(name))
    transaction.merge_folders(
        name, [folder for folder in before if get_size(folder) < threshold_bytes]
    )
    transaction.after_commit.add(announce_loads)
    # Loads already applied to the spine must not be treated as new by its next refresh.
    after = set(transaction.folders(name))
    applied = set(transaction.marker(APPLIED_LOADS, []))
    if after != before and before - after <= applied:
        transaction.mark(APPLIED_LOADS, sorted(applied ^ before ^ after))


def compact_raw_tables(transaction: Transaction) -> DataFrame:
    """Deduplicate the four fact tables, keeping the latest version of each resource.

    Returns one row per retained record, with its version count before compaction.
    """

    def compact_table(table: RawTable) -> DataFrame:
        lake_name = raw_name(table.name)
        raw_df = transaction.read(lake_name)
        latest_df = transaction.replace(lake_name, get_latest_versions(raw_df, table))
        return with_version_counts(latest_df, raw_df, table).select(
            lit(table.name).alias("table_name"),
            col(table.id_column).alias("resource_id"),
            "patient_id",
            col(table.status_column).alias("status"),
            read_time("_ingested_at").alias("ingested_at"),
            "n_versions",
        )

    transaction.after_commit.add(announce_loads)
    return union_all(map_concurrently(transaction.spark, compact_table, FACT_TABLES))


def quarantine_name(table: RawTable) -> str:
    return f"quarantine/{table.name}"


def quarantine_rejects(transaction: Transaction) -> DataFrame:
    """Quarantine the fact rows that staging rejects, with the reason; return counts by reason."""

    def write_rejects(table: RawTable) -> DataFrame:
        rejected_df = filter_rejected_rows(
            transaction.read(raw_name(table.name)), table
        )
        quarantined_df = transaction.replace(quarantine_name(table), rejected_df)
        return count_rejects(quarantined_df).select(
            lit(table.name).alias("table_name"), "*"
        )

    return union_all(map_concurrently(transaction.spark, write_rejects, FACT_TABLES))
