"""Readers for incoming FHIR bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, xxhash64

from carelake.sources.tables import read_parquet

BUNDLE_FORMATS = ("parquet", "json")


def read_bundles(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read bundles from a Parquet table or from one ``<patient id>.json`` file per bundle."""
    if file_format == "parquet":
        return read_parquet(spark, path, "fhir_bundles")
    if file_format != "json":
        raise ValueError(
            f"file_format must be one of {BUNDLE_FORMATS}, not {file_format!r}"
        )
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files.select(
        xxhash64("_metadata.file_path").alias("bundle_id"),
        regexp_replace("_metadata.file_name", r"\.json$", "").alias("patient_id"),
        lit("completed").alias("query_status"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        col("value").alias("body"),
    )
