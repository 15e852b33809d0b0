"""Helpers for building small inputs and for comparing results with DuckDB."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from carelake.ml.features import LABEL
from carelake.settings import RunSettings
from carelake.sources.schemas import SCHEMAS
from carelake.sources.tables import create_literal_df, table_path

RUN_SETTINGS = RunSettings.for_date(date(2025, 7, 1))

# JSON string columns, which are compared by parsed value.
JSON_COLUMNS = {"_raw", "resource_json", "properties"}


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def make_df(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame; `schema` is an input table name or DDL. Omitted columns are null."""
    return create_literal_df(spark, rows, SCHEMAS.get(schema, schema))


def collect_records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def column(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict that maps `key_col` to `value_col`."""
    return dict(df.select(key_col, value_col).collect())


def fetch_sql_records(data_dir: str, sql: str) -> list[dict]:
    result = connect_duckdb(data_dir).sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _normalize_rows(rows: Iterable[Mapping]) -> list[list[tuple]]:
    def normalize_value(name: str, value):
        if name in JSON_COLUMNS and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        return value

    def sort_key(row: list[tuple]) -> tuple:
        non_floats = [repr(value) for _, value in row if not isinstance(value, float)]
        return non_floats, [value for _, value in row if isinstance(value, float)]

    normalized = [
        [(name, normalize_value(name, value)) for name, value in row.items()]
        for row in rows
    ]
    return sorted(normalized, key=sort_key)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual_rows, expected_rows = (
        _normalize_rows(collect_records(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert [name for name, _ in actual_row] == [name for name, _ in expected_row]
        for (name, a), (_, b) in zip(actual_row, expected_row):
            if isinstance(a, float) and isinstance(b, float):
                is_equal = math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            else:
                is_equal = a == b and type(a) is type(b)
            assert is_equal, f"{name} is {a!r}, expected {b!r}, in {dict(actual_row)}"


def pairwise_auc(rows: list[dict], score_col: str) -> float:
    """Compute ROC-AUC over all positive (closed gap) and negative pairs, ignoring null scores."""
    positives, negatives = (
        np.array(
            [
                r[score_col]
                for r in rows
                if r[LABEL] == label and r[score_col] is not None
            ]
        )
        for label in (1, 0)
    )
    return float(np.sign(positives[:, None] - negatives).mean() + 1) / 2
