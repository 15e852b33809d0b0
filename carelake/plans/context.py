"""Shared settings and helpers for the predefined queries."""

from datetime import date

from pyspark.sql import SparkSession

from carelake.jobs.layout import initialize
from carelake.models import ClinicalModels
from carelake.session import new_scratch_path
from carelake.settings import RunSettings
from carelake.sources.lake import Lake
from carelake.sources.tables import make_table_reader

# Default run settings for the predefined queries.
DEFAULT_RUN = RunSettings.for_date(date(2025, 7, 1))


def create_models(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> ClinicalModels:
    return ClinicalModels(make_table_reader(spark, data_dir), settings)


def create_scratch_lake(spark: SparkSession, data_dir: str | None = None) -> Lake:
    """Create an application-scoped temporary lake, optionally seeded from ``data_dir``."""
    return initialize(Lake(spark, new_scratch_path(spark, "lake")), data_dir)
