import pytest
from pyspark.sql import SparkSession

from carelake.jobs.layout import initialize
from carelake.session import build_session
from carelake.sources.lake import Lake
from tests.odd_rows import write_tables_with_edge_cases
from tests.support import sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            # Keep small inputs in multiple partitions to exercise range boundaries and salting.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Use a time zone with DST to expose unintended conversions from wall-clock time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> str:
    """A directory containing the sample tables plus edge-case rows."""
    data_dir = str(tmp_path_factory.mktemp("tables"))
    write_tables_with_edge_cases(sample_data_dir("sf0.01"), data_dir)
    return data_dir


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """A lake with empty base tables."""
    return initialize(Lake(spark, tmp_path / "lake"))


@pytest.fixture
def loaded_lake(spark, tables, tmp_path) -> Lake:
    """A lake initialized from ``tables``."""
    return initialize(Lake(spark, tmp_path / "loaded"), tables)
