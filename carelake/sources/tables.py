"""Parquet input readers and a helper for building small literal DataFrames."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from carelake.sources.schemas import SCHEMAS

TableReader = Callable[[str], DataFrame]


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the declared schema for input ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), name)


def make_table_reader(spark: SparkSession, data_dir: str) -> TableReader:
    return partial(read_table, spark, data_dir)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small literal DataFrame, such as a job report, without starting Python workers."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
