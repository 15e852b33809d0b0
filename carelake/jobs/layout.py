"""Table locations in the lake, and lake initialization from existing tables."""

from pyspark.sql import DataFrame

from carelake.sources.lake import Lake, Snapshot
from carelake.sources.schemas import (
    RAW_TABLES,
    SCHEMAS,
    RawTable,
    build_extra_raw_table,
)
from carelake.sources.tables import TableReader, table_path

CHRONIC_CODES = "raw/chronic_codes"
SCORES = "analytics/gap_scores"

# The lake marker that lists the resource types loaded in addition to the five standard ones.
ADDED_TYPES = "added_resource_types"


def raw_name(table_name: str) -> str:
    return f"raw/{table_name}"


def added_tables(snapshot: Snapshot) -> list[RawTable]:
    return [
        build_extra_raw_table(resource_type)
        for resource_type in snapshot.marker(ADDED_TYPES, [])
    ]


def raw_tables(snapshot: Snapshot) -> list[RawTable]:
    return [*RAW_TABLES, *added_tables(snapshot)]


def raw_reader(snapshot: Snapshot) -> TableReader:
    """Return a reader that loads the raw tables and the chronic code list by unqualified name."""

    def read(table_name: str) -> DataFrame:
        return snapshot.read(raw_name(table_name))

    return read


def initialize(lake: Lake, data_dir: str | None = None) -> Lake:
    """Create any missing base tables in ``lake``, from ``data_dir`` if available, otherwise empty.

    The files in ``data_dir`` are read in place and never modified; later writes go to the lake.
    """
    lake_names = {table.name: raw_name(table.name) for table in RAW_TABLES}
    lake_names |= {"chronic_codes": CHRONIC_CODES, "stored_scores": SCORES}
    with lake.transaction() as transaction:
        for source_name, lake_name in lake_names.items():
            path = table_path(data_dir, source_name) if data_dir else None
            existing_path = path if path and lake.files.exists(path) else None
            transaction.create(lake_name, SCHEMAS[source_name], existing_path)
    return lake
