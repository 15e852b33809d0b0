"""Incremental refresh of the stored patient spine."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from carelake.functions.times import read_time, timestamp_literal
from carelake.jobs.layout import added_tables, raw_name
from carelake.jobs.warehouse import (
    APPLIED_LOADS,
    SPINE,
    record_applied_loads,
    spine_sources,
)
from carelake.models import ClinicalModels
from carelake.operators.keyed import union_all
from carelake.operators.skew import SkewAwareLookup
from carelake.settings import RunSettings
from carelake.sources.lake import Transaction

# Patients with rows excluded from the stored spine by its ingestion time cutoff.
_SPINE_EXCLUDED = "intermediate/spine_left_out"


def _build_filtered_spine(
    transaction: Transaction,
    settings: RunSettings,
    filter_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the spine after applying ``filter_rows`` to each of its raw source tables."""

    def read_filtered(name: str) -> DataFrame:
        df = transaction.read(raw_name(name))
        return filter_rows(df) if raw_name(name) in spine_sources(transaction) else df

    return ClinicalModels(
        read_filtered, settings, added_tables(transaction)
    ).patient_spine


def store_spine(
    transaction: Transaction, settings: RunSettings, loaded_before: datetime
) -> None:
    """Build the spine from rows ingested before the cutoff; the next refresh applies the rest."""
    is_new = coalesce(
        read_time("_ingested_at") >= timestamp_literal(loaded_before), lit(False)
    )
    spine = _build_filtered_spine(transaction, settings, lambda df: df.filter(~is_new))
    transaction.replace(SPINE.lake_name, spine)
    transaction.mark(SPINE.as_of_marker, str(settings.as_of))
    source_dfs = map(transaction.read, spine_sources(transaction))
    excluded_ids = union_all(
        df.filter(is_new).select("patient_id") for df in source_dfs
    )
    transaction.replace(_SPINE_EXCLUDED, excluded_ids.distinct())
    record_applied_loads(transaction)


def refresh_spine(transaction: Transaction, settings: RunSettings) -> DataFrame:
    """Recompute patients affected by new loads and return the spine with a ``change`` column.

    A load is new until it has been applied, regardless of its row timestamps, and only new loads
    are scanned for patient IDs. Affected patients are recomputed from all their rows, so resending
    a resource is idempotent. A refresh must use the stored spine's as-of date, because the ages and
    day counts of unaffected patients depend on that date.
    """
    as_of = str(settings.as_of)
    if transaction.marker(SPINE.as_of_marker) != as_of:
        raise ValueError(f"No spine is stored as of {as_of}; build one first")
    old_spine = transaction.read(SPINE.lake_name)
    applied_loads = set(transaction.marker(APPLIED_LOADS, []))
    tables = list(
        filter(transaction.has, [*spine_sources(transaction), _SPINE_EXCLUDED])
    )
    new_loads = {
        name: sorted(set(transaction.folders(name)) - applied_loads) for name in tables
    }
    if not any(new_loads.values()):
        return old_spine.withColumn("change", lit("kept"))

    id_dfs = (
        transaction.read_folders(*load).select("patient_id")
        for load in new_loads.items()
    )
    affected_lookup = SkewAwareLookup(
        union_all(id_dfs).distinct().withColumn("touched", lit(True)), ["patient_id"]
    )
    recomputed_df = _build_filtered_spine(
        transaction, settings, affected_lookup.matching
    )
    unaffected_df = affected_lookup.join(old_spine, "left_anti")
    new_spine = transaction.replace(
        SPINE.lake_name, unaffected_df.unionByName(recomputed_df)
    )
    record_applied_loads(transaction, tables)

    existing_ids = old_spine.select(
        col("patient_id").alias("known_id"), lit(True).alias("known")
    )
    change_type = when(isnull("known"), "inserted").when(col("touched"), "refreshed")
    return (
        affected_lookup.join(new_spine, "left")
        .join(existing_ids, col("patient_id").eqNullSafe(col("known_id")), "left")
        .select(*new_spine.columns, change_type.otherwise("kept").alias("change"))
    )
