"""Register lake tables in the Spark catalog so any session sharing it can query them with SQL."""

import re

from carelake.functions.sql import quoted
from carelake.jobs.layout import raw_name, raw_tables
from carelake.session import map_concurrently
from carelake.sources.lake import Lake
from carelake.sources.schemas import SCHEMAS

# Lake marker listing the catalog prefixes under which the raw tables are registered.
_PREFIXES = "catalog_prefixes"


def create_namespace(lake: Lake, prefix: str, layer: str) -> None:
    if not re.fullmatch(r"\w+", prefix, re.ASCII):
        raise ValueError(
            f"A catalog prefix may hold only letters, digits and _, not {prefix!r}"
        )
    location = quoted(f"{lake.root}/_catalog/{layer}")
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {prefix}_{layer} LOCATION {location}"
    )


def register_table(lake: Lake, lake_name: str, name: str) -> None:
    """Point the external table ``name`` at its committed folder, creating the table if needed."""
    spark = lake.spark
    df = lake.read(lake_name)
    folder = lake.location(lake_name)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, folder, "parquet", df.schema)
        return
    existing_dtypes = spark.table(name).dtypes
    if df.dtypes[: len(existing_dtypes)] != existing_dtypes:
        raise ValueError(
            f"The columns of {name} have changed; drop it from the catalog first"
        )
    if new_columns := ", ".join(map(" ".join, df.dtypes[len(existing_dtypes) :])):
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_columns})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(folder)}")
    spark.catalog.refreshTable(name)


def _sync_load_partitions(
    lake: Lake, table: str, base_path: str, loads: set[str]
) -> None:
    """Sync the external ``table`` to one partition per load, without listing or modifying files."""
    spark = lake.spark
    partitions = spark.sql(f"SHOW PARTITIONS {table}").collect()
    existing = {partition.removeprefix("load=") for (partition,) in partitions}
    if to_add := [
        f"PARTITION (load = '{n}') LOCATION {quoted(base_path + n)}"
        for n in loads - existing
    ]:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(to_add)}")
    if to_drop := [f"PARTITION (load = '{name}')" for name in existing - loads]:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(to_drop)}")


def _publish_raw_tables(lake: Lake, prefix: str, redefine: bool) -> None:
    """Publish each raw table as a view over its loads and any files used to seed the lake."""
    spark = lake.spark
    schemas = {table.name: table.schema for table in raw_tables(lake)}
    schemas["chronic_codes"] = SCHEMAS["chronic_codes"]

    def publish_table(name: str) -> None:
        view = f"{prefix}_raw.{name}"
        base_path = f"{lake.root}/{raw_name(name)}/"
        folders = lake.folders(raw_name(name))
        table = f"{view}_loads"
        seed_folders = [
            folder for folder in folders if not folder.startswith(base_path)
        ]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schemas[name]}, load string) USING parquet "
            f"PARTITIONED BY (load) LOCATION {quoted(f'{lake.root}/_catalog/raw/{name}')}"
        )
        loads = {
            folder.removeprefix(base_path)
            for folder in folders
            if folder not in seed_folders
        }
        _sync_load_partitions(lake, table, base_path, loads)
        # Defining the view lists its seed files, so incremental loads skip this if there are any.
        if redefine or not seed_folders:
            columns = ", ".join(field.split()[0] for field in schemas[name].split(", "))
            sources = [
                table,
                *(f"parquet.`{path.replace('`', '``')}`" for path in seed_folders),
            ]
            query = " UNION ALL ".join(
                f"SELECT {columns} FROM {source}" for source in sources
            )
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    map_concurrently(spark, publish_table, schemas)


def register_raw_tables(lake: Lake, prefix: str) -> None:
    """Register the raw tables in ``<prefix>_raw``, where subsequent loads also become visible."""
    create_namespace(lake, prefix, "raw")
    with lake.transaction() as transaction:
        transaction.mark(
            _PREFIXES, sorted({*transaction.marker(_PREFIXES, []), prefix})
        )
    _publish_raw_tables(lake, prefix, redefine=True)


def announce_loads(lake: Lake) -> None:
    """Sync the catalog with the latest committed state of the raw tables."""
    for prefix in lake.marker(_PREFIXES, []):
        if lake.spark.catalog.databaseExists(f"{prefix}_raw"):
            _publish_raw_tables(lake, prefix, redefine=False)
