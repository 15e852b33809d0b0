"""Tests for the warehouse build and maintenance jobs and the daily run that orchestrates them."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from carelake.jobs import maintenance, onboarding, spine_refresh, warehouse
from carelake.jobs.ingest import ingest
from carelake.jobs.layout import initialize, raw_name
from carelake.jobs.predictions import export_name
from carelake.jobs.snapshots import GAP_HISTORY, write_gap_snapshots
from carelake.plans.sql_text import render_sql
from carelake.sources.lake import Lake
from carelake.sources.schemas import FACT_TABLES, RAW_TABLES
from carelake.sources.tables import read_table
from tests.support import (
    RUN_SETTINGS,
    assert_same_rows,
    column,
    connect_duckdb,
    make_df,
    collect_records,
    fetch_sql_records,
)


def raw_row_counts(lake, tables=RAW_TABLES) -> list[int]:
    return [lake.read(raw_name(table.name)).count() for table in tables]


def load(lake, ingested_at, *resources):
    """Ingest a single bundle of synthetic FHIR resources."""
    body = json.dumps({"entry": [{"resource": resource} for resource in resources]})
    bundles_df = make_df(
        lake.spark, "fhir_bundles", [{"query_status": "completed", "body": body}]
    )
    with lake.transaction() as transaction:
        ingest(transaction, bundles_df, ingested_at)


def make_patient(patient_id) -> dict:
    return {"resourceType": "Patient", "id": patient_id}


@pytest.fixture(scope="module")
def after_load(tables):
    """Return a DuckDB connection with the requested patients' bundles appended to the raw tables."""
    connection = connect_duckdb(tables)
    requested_bundles_sql = (
        f"SELECT bundle_id FROM ({render_sql('judged_bundles')}) WHERE is_requested"
    )
    for table in RAW_TABLES:
        connection.sql(
            f"""CREATE TABLE loaded_{table.name} AS FROM {table.name} UNION ALL BY NAME
                SELECT {", ".join(table.columns)}, '2025-07-01T12:00:00' AS _ingested_at
                FROM ({render_sql(table.name.replace("raw", "flatten"))})
                WHERE bundle_id IN ({requested_bundles_sql})"""
        )
        connection.sql(
            f"CREATE OR REPLACE VIEW {table.name} AS FROM loaded_{table.name}"
        )
    return connection


def test_views_reflect_loads_merges_and_compaction_and_old_files_are_retained(
    spark, tables, tmp_path
):
    lake = initialize(Lake(spark, tmp_path / "a lake's root"), tables)
    warehouse.build_warehouse(lake, RUN_SETTINGS, ["fhir"], "followed")
    reader_session = spark.newSession()
    observation = {"resourceType": "Observation", "id": "o"}

    def count_view_rows() -> int:
        view_count = reader_session.table("followed_raw.raw_observations").count()
        assert view_count == lake.read("raw/raw_observations").count()
        return view_count

    initial_count = count_view_rows()
    for _ in range(2):
        load(lake, RUN_SETTINGS.run_time, observation)
    snapshot_df = lake.read("raw/raw_observations")
    assert count_view_rows() == initial_count + 2
    with lake.transaction() as transaction:
        maintenance.merge_small_folders(transaction, "raw/raw_observations")
    assert count_view_rows() == initial_count + 2
    with lake.transaction() as transaction:
        maintenance.compact_raw_tables(transaction)
    assert (
        count_view_rows() < initial_count and snapshot_df.count() == initial_count + 2
    )


@pytest.mark.parametrize("subcodes", [False, True])
def test_staging_views_match_models(spark, loaded_lake, subcodes):
    settings = replace(RUN_SETTINGS, chronic_subcodes=subcodes)
    warehouse.build_warehouse(loaded_lake, settings, ["fhir"], "viewed")
    view_df = spark.newSession().table("viewed_staging.stage_conditions")
    assert_same_rows(
        view_df, warehouse.stored_models(loaded_lake, settings).stage_conditions
    )


def test_onboarded_resource_type_is_included_in_later_loads_and_refreshes(spark, lake):
    load(lake, RUN_SETTINGS.run_time, make_patient("a"), make_patient("b"))
    warehouse.build_warehouse(lake, RUN_SETTINGS, ["patient_spine"], "extended")
    onboarding.onboard(
        lake,
        make_df(spark, "fhir_bundles", []),
        ["Procedure"],
        RUN_SETTINGS,
        "extended",
    )
    procedure = {
        "resourceType": "Procedure",
        "id": "x",
        "subject": {"reference": "Patient/a"},
    }
    load(lake, RUN_SETTINGS.run_time, procedure, procedure)
    with lake.transaction() as transaction:
        spine_df = spine_refresh.refresh_spine(transaction, RUN_SETTINGS)
    assert column(spine_df, "patient_id", "n_procedure") == {"a": 1, "b": 0}
    assert spark.table("extended_staging.stage_procedure").count() == 2
    assert "n_procedure" in spark.table("extended_intermediate.patient_spine").columns
    with pytest.raises(ValueError, match="Patient"):
        onboarding.onboard(
            lake, make_df(spark, "fhir_bundles", []), ["Patient"], RUN_SETTINGS
        )


def test_refresh_applies_each_load_once_regardless_of_ingestion_time(lake):
    def refresh_and_get_changes() -> dict:
        with lake.transaction() as transaction:
            rows = collect_records(
                spine_refresh.refresh_spine(transaction, RUN_SETTINGS)
            )
        return {row["patient_id"]: row["change"] for row in rows}

    load(lake, RUN_SETTINGS.run_time, make_patient("a"), make_patient("b"))
    with lake.transaction() as transaction:
        warehouse.build_tables(transaction, RUN_SETTINGS, [warehouse.SPINE])
    load(lake, datetime(2025, 7, 1, 15), make_patient("a"))
    assert refresh_and_get_changes() == {"a": "refreshed", "b": "kept"}
    load(lake, datetime(2025, 7, 1, 12), make_patient("c"))
    assert refresh_and_get_changes() == {"a": "kept", "b": "kept", "c": "inserted"}
    with lake.transaction() as transaction:
        maintenance.merge_small_folders(transaction, "raw/raw_patients")
    assert len(lake.folders("raw/raw_patients")) == 1
    version = lake.version()
    assert (
        set(refresh_and_get_changes().values()) == {"kept"}
        and lake.version() == version
    )


def test_build_warehouse_rejects_unknown_layers(lake):
    with pytest.raises(ValueError, match="layers"):
        warehouse.build_warehouse(lake, RUN_SETTINGS, ["gold"])


def test_spine_refresh_is_idempotent_and_matches_full_rebuild(loaded_lake, tables):
    with loaded_lake.transaction() as transaction:
        spine_refresh.store_spine(
            transaction, RUN_SETTINGS, loaded_before=datetime(2025, 5, 1)
        )
    expected_rows = fetch_sql_records(tables, render_sql("patient_spine"))
    for _ in range(2):
        with loaded_lake.transaction() as transaction:
            spine_refresh.refresh_spine(transaction, RUN_SETTINGS)
        assert_same_rows(loaded_lake.read(warehouse.SPINE.lake_name), expected_rows)

    with pytest.raises(
        ValueError, match="2025-07-02"
    ), loaded_lake.transaction() as transaction:
        spine_refresh.refresh_spine(
            transaction, replace(RUN_SETTINGS, run_time=datetime(2025, 7, 2))
        )


def test_compaction_is_idempotent(loaded_lake):
    row_counts = [raw_row_counts(loaded_lake, FACT_TABLES)]
    for _ in range(2):
        with loaded_lake.transaction() as transaction:
            maintenance.compact_raw_tables(transaction)
        row_counts.append(raw_row_counts(loaded_lake, FACT_TABLES))
    assert all(
        before > after_first == after_second
        for before, after_first, after_second in zip(*row_counts)
    )
    for table in FACT_TABLES:
        assert (
            tuple(loaded_lake.read(raw_name(table.name)).columns)
            == table.stored_columns
        )


def test_quarantined_and_staged_counts_sum_to_raw_counts(loaded_lake):
    with loaded_lake.transaction() as transaction:
        maintenance.quarantine_rejects(transaction)
    models = warehouse.stored_models(loaded_lake, RUN_SETTINGS)
    total_counts = [
        models.get(view.name).count()
        + loaded_lake.read(maintenance.quarantine_name(table)).count()
        for view, table in zip(warehouse.VIEWS[1:], FACT_TABLES)
    ]
    assert total_counts == raw_row_counts(loaded_lake, FACT_TABLES)


def test_rerunning_snapshot_date_overwrites_only_its_partition(loaded_lake):
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    versions = []
    for dates in ([may, june], [june]):
        with loaded_lake.transaction() as transaction:
            write_gap_snapshots(
                transaction, warehouse.stored_models(transaction, RUN_SETTINGS), dates
            )
        versions.append(loaded_lake.read(GAP_HISTORY))
    assert_same_rows(*versions)
    unchanged_files = set(versions[0].inputFiles()) & set(versions[1].inputFiles())
    assert unchanged_files and all(str(may) in path for path in unchanged_files)
