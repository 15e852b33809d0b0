"""Parquet tables with atomic multi-table transactions.

Plain Parquet has no transactions, but a load must update five tables atomically and an interrupted
merge must leave the existing table intact. Every write therefore goes to a new directory, and a
versioned JSON manifest in ``_commits`` lists the directories that make up each table. Readers see
only committed directories, and data is never modified in place or deleted.
"""

import copy
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from carelake.sources.files import HadoopFileSystem

_PARTITION_COLUMN = "part"

_commit_lock = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has modified a table that this transaction also modifies."""


class Snapshot:
    """Read interface shared by lakes and transactions."""

    spark: SparkSession
    root: str

    def _current(self) -> dict:
        raise NotImplementedError

    def _entry(self, name: str) -> dict:
        tables = self._current()["tables"]
        if name not in tables:
            raise LookupError(f"The lake at {self.root} has no table {name!r}")
        return tables[name]

    def has(self, name: str) -> bool:
        return name in self._current()["tables"]

    def table_names(self) -> list[str]:
        """Return the Parquet table names, excluding exports and models."""
        return [
            name
            for name, entry in self._current()["tables"].items()
            if "schema" in entry
        ]

    def folders(self, name: str) -> list[str]:
        return list(self._entry(name)["folders"])

    def read(self, name: str, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read a table or selected partitions. Later commits do not affect the result."""
        folders = self.folders(name)
        if partitions is not None:
            partition_values = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        return self.read_folders(name, folders)

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(name)["schema"])
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns)
        return self.spark.read.schema(schema).parquet(*folders)

    def location(self, name: str) -> str:
        """Return the path of a single-directory entry: an overwritten table, export or model."""
        (folder,) = self.folders(name)
        return folder

    def marker(self, name: str, default: Any = None) -> Any:
        return self._current()["markers"].get(name, default)


class Lake(Snapshot):
    """The tables, published files and progress markers under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.root = self.files.qualify(str(root))
        self._version = 0
        self._state = {"tables": {}, "markers": {}}

    def folders_in_use(self) -> set[str]:
        """Return the data directories a retention policy must keep; the rest hold old versions."""
        entries = self._current()["tables"].values()
        return {folder for entry in entries for folder in entry["folders"]}

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        self._current()
        return self._version

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Stage writes and commit them when the block exits without an exception."""
        base_state = self._current()
        transaction = Transaction(self, copy.deepcopy(base_state))
        yield transaction
        if transaction.state != base_state:
            self._commit(base_state, transaction.state)
        for callback in transaction.after_commit:
            callback(self)

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _current(self) -> dict:
        with _commit_lock:
            return self._refresh()

    def _refresh(self) -> dict:
        """Load the latest commit, using exponential search to avoid listing a long commit log."""
        version, stride = self._version, 1
        while stride:
            if self.files.exists(self._commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._version:
            self._state = self.files.read_json(self._commit_file(version))
            self._version = version
        return self._state

    def _commit(self, base_state: dict, new_state: dict) -> None:
        with _commit_lock:
            merged_state = copy.deepcopy(self._refresh())
            for section, entries in new_state.items():
                for name, entry in entries.items():
                    if entry == base_state[section].get(name):
                        continue
                    if merged_state[section].get(name) != base_state[section].get(name):
                        raise ConcurrentWriteError(name)
                    merged_state[section][name] = entry
            self.files.create_json(self._commit_file(self._version + 1), merged_state)


class Transaction(Snapshot):
    """A set of writes committed atomically, with read-your-writes semantics."""

    def __init__(self, lake: Lake, state: dict):
        self.lake = lake
        self.spark = lake.spark
        self.root = lake.root
        self.state = state
        self.after_commit: set[Callable[[Lake], None]] = set()
        self._tables = state["tables"]

    def mark(self, name: str, value: Any) -> None:
        """Set a progress marker that is committed atomically with the data it describes."""
        self.state["markers"][name] = value

    def next_number(self, counter: str) -> int:
        self.mark(counter, self.marker(counter, 0) + 1)
        return self.marker(counter)

    def create(self, name: str, schema: str, source_path: str | None = None) -> None:
        """Create a table if it does not exist, either empty or from Parquet at ``source_path``.

        Existing files are registered in place and never copied or modified, so the cost does not
        depend on the table size.
        """
        if not self.has(name):
            folders = [self.lake.files.qualify(source_path)] if source_path else []
            self._tables[name] = _build_table_entry(StructType.fromDDL(schema), folders)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self._tables[name] = _build_table_entry(df.schema, self._write(name, df))
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, partition: Column | None = None
    ) -> DataFrame:
        """Append ``df``, optionally partitioned by a date or number, and read back the new rows."""
        entry = self._tables.setdefault(name, _build_table_entry(df.schema, []))
        new_folders = self._write(name, _conform_to_schema(df, entry), partition)
        entry["folders"] += new_folders
        return self.read_folders(name, new_folders)

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Sequence[Any]
    ) -> DataFrame:
        """Overwrite the partitions whose ``column`` value is in ``values`` with ``df``."""
        if self.has(name):
            replaced_values = set(map(str, values))
            retained_folders = [
                path
                for path in self.folders(name)
                if _parse_partition_value(path) not in replaced_values
            ]
            self._tables[name]["folders"] = retained_folders
        return self.append(name, df, col(column))

    def merge_folders(self, name: str, folders: Sequence[str]) -> None:
        """Compact ``folders`` into one directory per partition without changing the data."""
        by_partition = defaultdict(list)
        for folder in folders:
            by_partition[_parse_partition_value(folder)].append(folder)
        to_compact = {
            folder
            for group in by_partition.values()
            if len(group) > 1
            for folder in group
        }
        if to_compact:
            df = self.read_folders(name, sorted(to_compact))
            partition = None
            if None in by_partition:
                df = df.hint("rebalance")
            else:
                partition = regexp_extract(
                    "_metadata.file_path", f"/{_PARTITION_COLUMN}=([^/]+)/[^/]+$", 1
                )
            retained_folders = [
                folder for folder in self.folders(name) if folder not in to_compact
            ]
            self._tables[name]["folders"] = retained_folders + self._write(
                name, df, partition
            )

    def publish(self, name: str, write: Callable[[str], None]) -> str:
        """Replace ``name`` with a new directory that ``write`` populates in any format."""
        folder = self._new_folder(name)
        write(folder)
        self._tables[name] = {"folders": [folder]}
        return folder

    def export(self, name: str, write: Callable[[str], None]) -> str:
        """Like ``publish``, but for consumers that read the fixed path ``<root>/<name>``.

        The complete export is visible at that path as soon as it is written, before the commit.
        The previous export is archived under ``_superseded``.
        """
        fs = self.lake.files
        target = f"{self.root}/{name}"
        temp_path = self._new_folder(f"_drafts/{name}")
        write(temp_path)
        if fs.exists(target):
            fs.rename(target, self._new_folder(f"_superseded/{name}"))
        fs.rename(temp_path, target)
        self._tables[name] = {"folders": [target]}
        return target

    def _current(self) -> dict:
        return self.state

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def _write(
        self, name: str, df: DataFrame, partition: Column | None = None
    ) -> list[str]:
        folder = self._new_folder(name)
        if partition is None:
            df.write.parquet(folder)
            return [folder]
        # Rebalancing coalesces a small partition into one file and splits a large one across many.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
        return [
            path
            for path in self.lake.files.children(folder)
            if _parse_partition_value(path)
        ]


def _parse_partition_value(folder: str) -> str | None:
    name, _, value = folder.rpartition("/")[2].partition("=")
    return value if name == _PARTITION_COLUMN else None


def _build_table_entry(schema: StructType, folders: list[str]) -> dict:
    return {"schema": schema.jsonValue(), "folders": folders}


def _conform_to_schema(df: DataFrame, entry: dict) -> DataFrame:
    """Reorder columns to match the table schema, raising if column names or types differ."""
    fields = StructType.fromJson(entry["schema"]).fields
    expected = {field.name: field.dataType.simpleString() for field in fields}
    if dict(df.dtypes) != expected:
        raise ValueError(
            f"Rows with columns {dict(df.dtypes)} do not fit a table of {expected}"
        )
    return df.select(*expected)


def get_distinct_partitions(df: DataFrame, partition: Column) -> list:
    """Collect the distinct partition values in ``df``: dates or a fixed number of buckets."""
    return [value for (value,) in df.select(partition).distinct().collect()]
