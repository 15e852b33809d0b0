"""Load bundles into the raw tables, export them as JSON, or count their resources in a dry run."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    regexp_extract,
    regexp_replace,
    zeroifnull,
)

from carelake.functions.json_text import get_scalar_at_path
from carelake.jobs.catalog import announce_loads
from carelake.jobs.layout import raw_name, raw_tables
from carelake.operators.bundles import (
    explode_bundle_entries,
    build_bundle_inventory,
    find_skipped_bundles,
    filter_supported_resources,
    filter_requested_bundles,
)
from carelake.operators.flatten import (
    raw_rows,
    with_parsed_resource,
    filter_by_date_range,
)
from carelake.operators.keyed import union_all
from carelake.session import map_concurrently, materialize
from carelake.sources.lake import Transaction
from carelake.sources.schemas import RAW_TABLES, RawTable

log = logging.getLogger(__name__)

SKIPPED_BUNDLES = "quarantine/bundles"
JSON_EXPORT = "exports/resources"
OUTPUT_MODES = ("tables", "json")


def ingest(
    transaction: Transaction,
    bundles: DataFrame,
    ingested_at: datetime,
    patient_ids: DataFrame | None = None,
    output: str = "tables",
    date_from: date | None = None,
    date_to: date | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Load bundles, optionally filtered by ``patient_ids``, and return the selected mode's report.

    Args:
        output: ``tables`` appends to the raw tables; ``json`` exports the resources unflattened.
        date_from, date_to: Exclude resources with a known clinical date outside this range.
        dry_run: Report the bundle contents without writing anything.
    """
    if output not in OUTPUT_MODES:
        raise ValueError(f"output must be one of {OUTPUT_MODES}, not {output!r}")
    if patient_ids is not None:
        bundles = filter_requested_bundles(bundles, patient_ids)
    if dry_run:
        return preview_load(bundles, date_from, date_to)
    if output == "json":
        return export_json(transaction, bundles, date_from, date_to)
    for table in raw_tables(transaction):
        transaction.create(raw_name(table.name), table.schema)
    existing = {
        table: transaction.read(raw_name(table.name))
        for table in raw_tables(transaction)
    }
    appended = append_to_raw_tables(
        transaction, bundles, ingested_at, date_from, date_to
    )
    return union_all(
        _build_load_report(table, df, appended.get(table, df.limit(0)))
        for table, df in existing.items()
    )


def _select_resources(
    entries: DataFrame,
    date_from: date | None,
    date_to: date | None,
    tables: Sequence[RawTable] = RAW_TABLES,
) -> DataFrame:
    resources = filter_supported_resources(
        entries, [table.resource_type for table in tables]
    )
    if date_from or date_to:
        return filter_by_date_range(resources, date_from, date_to).select(
            *resources.columns
        )
    return resources


def _count_by_type(resources: DataFrame) -> dict[str, int]:
    return dict(resources.groupBy("resource_type").count().collect())


@contextmanager
def _cached_bundle_entries(bundles: DataFrame) -> Iterator[DataFrame]:
    entries = explode_bundle_entries(bundles).persist()
    try:
        yield entries
    finally:
        entries.unpersist()


def preview_load(
    bundles: DataFrame, date_from: date | None = None, date_to: date | None = None
) -> DataFrame:
    """Count each bundle's resources and log the per-type totals that would be loaded."""
    inventory = materialize(build_bundle_inventory(bundles))
    sums = [
        zeroifnull(F.sum(t.count_column)).alias(t.resource_type) for t in RAW_TABLES
    ]
    log.info("Dry run, resources found: %s", inventory.agg(*sums).first().asDict())
    if date_from or date_to:
        in_range_df = _select_resources(
            explode_bundle_entries(bundles), date_from, date_to
        )
        log.info(
            "Dry run, resources within the date range: %s", _count_by_type(in_range_df)
        )
    return inventory


def append_to_raw_tables(
    transaction: Transaction,
    bundles: DataFrame,
    ingested_at: datetime,
    date_from: date | None = None,
    date_to: date | None = None,
    tables: Sequence[RawTable] = (),
) -> dict[RawTable, DataFrame]:
    """Flatten bundles into ``tables`` (default: all raw tables) and quarantine unusable bundles.

    Returns the appended rows for each table that received data. Previous loads are neither read
    nor listed.
    """
    tables = tables or raw_tables(transaction)
    for table in tables:
        transaction.create(raw_name(table.name), table.schema)
    transaction.after_commit.add(announce_loads)
    with _cached_bundle_entries(bundles) as entries:
        resources = _select_resources(entries, date_from, date_to, tables)
        counts_by_type = _count_by_type(resources)
        log.info("Resources to append: %s", counts_by_type)

        def append_to_table(table: RawTable) -> DataFrame:
            df = raw_rows(resources, table, ingested_at.isoformat())
            return transaction.append(raw_name(table.name), df)

        target_tables = [
            table for table in tables if table.resource_type in counts_by_type
        ]
        appended = map_concurrently(transaction.spark, append_to_table, target_tables)
        _quarantine_bundles(transaction, find_skipped_bundles(entries))
    return dict(zip(target_tables, appended))


def _quarantine_bundles(transaction: Transaction, skipped_df: DataFrame) -> None:
    counts_by_reason = dict(skipped_df.groupBy("reason").count().collect())
    if counts_by_reason:
        transaction.append(SKIPPED_BUNDLES, skipped_df)
        log.warning(
            "Skipped bundles, listed in %s: %s", SKIPPED_BUNDLES, counts_by_reason
        )


def _build_load_report(
    table: RawTable, existing_df: DataFrame, appended_df: DataFrame
) -> DataFrame:
    n_before = existing_df.agg(count("*")).scalar()
    counts = appended_df.agg(
        count("*").alias("n_appended"), count_distinct("patient_id").alias("n_patients")
    )
    return counts.select(
        lit(table.name).alias("table_name"),
        n_before.alias("n_before"),
        "n_appended",
        (n_before + col("n_appended")).alias("n_after"),
        "n_patients",
    )


def export_json(
    transaction: Transaction,
    bundles: DataFrame,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Overwrite the JSON Lines export, partitioned by resource type, and return its contents."""
    # Line breaks in JSON only occur as whitespace between tokens, so they are safe to replace.
    lines = _select_resources(
        explode_bundle_entries(bundles), date_from, date_to
    ).select("resource_type", regexp_replace("resource_json", r"[\r\n]", " "))
    files = transaction.lake.files

    def write_json_lines(folder: str) -> None:
        # The text writer preserves the JSON verbatim, but its .txt files need renaming to .json.
        lines.write.partitionBy("resource_type").text(folder)
        for partition in files.children(folder):
            for file in (
                files.children(partition) if "=" in partition.rpartition("/")[2] else []
            ):
                files.rename(file, file.removesuffix(".txt") + ".json")

    return read_json_export(
        transaction.spark, transaction.export(JSON_EXPORT, write_json_lines)
    )


def read_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a possibly empty JSON export, deriving each resource's type from its partition path."""
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        regexp_extract("_metadata.file_path", r"=(\w+)/[^/]+$", 1).alias(
            "resource_type"
        ),
        col("value").alias("resource_json"),
    )
    resource = col("resource")
    return with_parsed_resource(lines).select(
        "resource_type",
        get_scalar_at_path(resource, "$.id").alias("resource_id"),
        get_scalar_at_path(resource, "$.subject.reference").alias("subject_reference"),
        "resource_json",
    )
