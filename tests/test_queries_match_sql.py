"""Test that Spark queries match the results of their reference SQL in DuckDB."""

import pytest

from carelake.plans.catalog import QUERIES
from carelake.plans.sql_text import SQL_FOLDER, render_sql
from tests.support import assert_same_rows, connect_duckdb

QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()]


def test_visit_requirement_only_downgrades_patients_without_visits(spark, tables):
    conn, expected = connect_duckdb(tables), []
    for encounter_table in ("raw_encounters", "clinic_encounters"):
        conn.sql(
            f"CREATE OR REPLACE VIEW raw_encounters AS FROM '{tables}/{encounter_table}.parquet'"
        )
        mart = conn.sql(f"""SELECT '{encounter_table}' AS encounter_table, * REPLACE (
                    is_ed_high_utilizer AND (ed_visits_12mo > 0 OR is_ed_high_utilizer IS NULL)
                        AS is_ed_high_utilizer,
                    is_ed_super_utilizer AND (ed_visits_12mo > 0 OR is_ed_super_utilizer IS NULL)
                        AS is_ed_super_utilizer,
                    is_ip_high_utilizer AND (ip_admissions_12mo > 0 OR is_ip_high_utilizer IS NULL)
                        AS is_ip_high_utilizer,
                    if(ed_visits_12mo > 0, utilization_tier, 'no_ed_visits') AS utilization_tier)
                FROM ({render_sql("utilization_mart")})""")
        expected += [dict(zip(mart.columns, row)) for row in mart.fetchall()]
    assert_same_rows(
        QUERIES["utilization_mart_visit_required"](spark, tables), expected
    )
