"""Test that reports succeed with fixed row counts on empty tables, as in a new deployment."""

import pyarrow.parquet as pq
import pytest

from carelake.plans.catalog import QUERIES
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import table_path

FIXED_ROW_COUNTS = {
    "time_text_audit": 7,
    "event_schema_violations": 35,
    "utilization_population_stats": 1,
    "stored_score_metrics": 1,
    "isotonic_score_calibration": 0,
    "export_resources_json": 0,
    "approx_oversized_charts": 0,
    "patient_identity_clusters": 0,
}


@pytest.fixture(scope="module")
def empty_tables(tables, tmp_path_factory) -> str:
    tables_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        schema = pq.read_schema(table_path(tables, name))
        pq.write_table(schema.empty_table(), table_path(tables_dir, name))
    return tables_dir


@pytest.mark.parametrize("name", FIXED_ROW_COUNTS)
def test_report_on_empty_tables(spark, empty_tables, name):
    assert len(QUERIES[name](spark, empty_tables).collect()) == FIXED_ROW_COUNTS[name]


def test_daily_refresh_succeeds_on_empty_tables(spark, empty_tables):
    report = QUERIES["daily_refresh_run"](spark, empty_tables)
    assert report.select("status", "n_rows").collect() == [("ok", 0)] * 6
