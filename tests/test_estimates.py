"""Test that approximate queries stay within their error bounds of the exact results."""

import math

from carelake.plans.catalog import QUERIES
from carelake.plans.sql_text import render_sql
from tests.support import connect_duckdb


def query_exact_values(tables, sql: str, num_key_columns: int) -> dict:
    rows = connect_duckdb(tables).sql(sql).fetchall()
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def assert_near_rank(
    estimate: float, quantile: float, sorted_values: list[float]
) -> None:
    count = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.005) * count), 1)
    max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_active_patient_counts(spark, tables):
    exact = query_exact_values(
        tables,
        f"""
        SELECT grouping(month, class_code, state), month, class_code, state, count(*),
               count(DISTINCT patient_id)
        FROM (
            SELECT *, date_trunc('month', encounter_date)::DATE AS month
            FROM ({render_sql("stage_encounters")})
        ) JOIN ({render_sql("stage_patients")}) USING (patient_id)
        GROUP BY CUBE (month, class_code, state)
        """,
        4,
    )
    rows = QUERIES["approx_active_patient_counts"](spark, tables).collect()
    assert len(rows) == len(exact)
    for row in rows:
        n_rows, n_patients = exact[row[:4]]
        assert row.n_rows == n_rows
        assert abs(row.approx_patients - n_patients) <= max(0.05 * n_patients, 2)


def test_latency_percentiles(spark, tables):
    exact = query_exact_values(
        tables,
        f"""
        SELECT event_name, customer_id, list(latency ORDER BY latency)
        FROM (
            SELECT *, try_cast(p ->> property AS DOUBLE) AS latency
            FROM ({render_sql("inspected_events")})
            JOIN (VALUES ('patient_record_retrieved', 'latency_ms'),
                         ('fhir_query_executed', 'duration_ms'),
                         ('warehouse_export_triggered', 'duration_ms')
            ) timed(event_name, property) USING (event_name)
        )
        WHERE latency IS NOT NULL
        GROUP BY event_name, ROLLUP (customer_id)
        """,
        2,
    )
    rows = QUERIES["approx_api_latency_percentiles"](spark, tables).collect()
    assert len(rows) == len(exact)
    for row in rows:
        (latencies,) = exact[row[:2]]
        assert (row.n_events, row.max_ms) == (len(latencies), latencies[-1])
        for name, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            assert_near_rank(row[name], quantile, latencies)


def test_oversized_charts(spark, tables):
    exact = query_exact_values(
        tables,
        f"""
        SELECT table_name, patient_id, count(*), sum(count(*)) OVER (PARTITION BY table_name)
        FROM ({render_sql("raw_records")})
        WHERE table_name <> 'raw_patients'
        GROUP BY table_name, patient_id
        """,
        2,
    )
    estimates = {
        row[:2]: row
        for row in QUERIES["approx_oversized_charts"](spark, tables).collect()
    }
    assert {
        key for key, (n_rows, total) in exact.items() if n_rows >= 0.005 * total
    } <= estimates.keys()
    for key, row in estimates.items():
        n_rows, total = exact[key]
        assert row.table_rows == total and n_rows >= 0.004 * total
        assert abs(row.approx_rows - n_rows) <= 0.001 * total
