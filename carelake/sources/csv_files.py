"""Lossless CSV I/O that preserves whitespace, quotes, newlines, empty strings and microseconds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, regexp_replace, trim
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from carelake.sources.schemas import SCHEMAS

ROWS_PER_FILE = 2_000_000

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Quoted newlines make a file unsplittable, so limit files to a size one task can read.
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    # Fail if the header does not match the schema instead of silently misaligning columns.
    "enforceSchema": "false",
    # Use a sentinel absent from the data, so unquoted empty fields are null and "" stays empty.
    "nullValue": "\0",
}

# Matches a line that is not a complete record: it is blank or has an unclosed quote.
_PARTIAL_LINE_PATTERN = r'^\s*+$|^(?:[^"]*+"[^"]*+")*+[^"]*+"[^"]*+$'


class MalformedValuesError(ValueError):
    """Raised when CSV values cannot be cast to their column types."""


def to_string_schema(schema: str) -> StructType:
    names = StructType.fromDDL(schema).names
    return StructType([StructField(name, StringType()) for name in names])


def _cast_field(field: StructField) -> Column:
    column = col(field.name)
    if isinstance(field.dataType, IntegralType):
        # Tools that store nullable integers as floats write 1 as 1.0.
        column = regexp_replace(column, r"(?<=[0-9])\.0*\s*$", "")
    return column.try_cast(field.dataType)


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.select(
        *[_cast_field(field).alias(field.name) for field in StructType.fromDDL(schema)]
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header. Malformed values become null for the caller to reject."""
    raw_df = (
        spark.read.schema(to_string_schema(schema)).options(**READ_OPTIONS).csv(path)
    )
    return cast_to_schema(raw_df, schema)


def _read_csv_as_strings(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all columns as strings, splitting large files unless quoted newlines prevent it."""
    is_splittable = (
        spark.read.text(path)
        .filter(col("value").rlike(_PARTIAL_LINE_PATTERN))
        .isEmpty()
    )
    options = {**READ_OPTIONS, "multiLine": not is_splittable}
    return spark.read.schema(to_string_schema(schema)).options(**options).csv(path)


def read_csv_strictly(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files of any size with a header, raising if a non-empty value cannot be cast."""
    raw_df = _read_csv_as_strings(spark, path, schema)
    count_exprs = [
        count_if((trim(field.name) != "") & _cast_field(field).isNull()).alias(
            field.name
        )
        for field in StructType.fromDDL(schema)
    ]
    if malformed_counts := {
        name: n for name, n in raw_df.agg(*count_exprs).first().asDict().items() if n
    }:
        raise MalformedValuesError(
            f"Unreadable values per column in {path}: {malformed_counts}"
        )
    return cast_to_schema(raw_df, schema)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_patient_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read an id list of any size from CSV with a single ``patient_id`` column."""
    return _read_csv_as_strings(spark, path, SCHEMAS["patient_requests"])
