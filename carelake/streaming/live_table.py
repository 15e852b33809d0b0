"""Merge-on-read tables with one current row per key. Write cost scales with the changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from carelake.operators.keyed import deduplicate_by_key
from carelake.sources.lake import Snapshot, Transaction

_VERSION_COLUMN = "_change"


def _latest_version_order() -> list[Column]:
    return [-col(_VERSION_COLUMN)]


@dataclass(frozen=True)
class LiveTable:
    """A table that appends changes and reads the first row per key, ordered by ``preference``.

    Batches never read or rewrite the table. The maintenance job drops superseded rows.
    """

    name: str
    keys: Sequence[str]
    preference: Callable[[], list[Column]] = _latest_version_order

    def read(self, snapshot: Snapshot) -> DataFrame:
        return deduplicate_by_key(
            snapshot.read(self.name), self.keys, self.preference()
        ).drop(_VERSION_COLUMN)

    def upsert(self, transaction: Transaction, df: DataFrame) -> None:
        transaction.append(self.name, self._numbered(transaction, df))

    def replace(self, transaction: Transaction, df: DataFrame) -> None:
        transaction.replace(self.name, self._numbered(transaction, df))

    def drop_superseded(self, transaction: Transaction) -> None:
        if transaction.has(self.name) and len(transaction.folders(self.name)) > 1:
            self.replace(transaction, self.read(transaction))

    def _numbered(self, transaction: Transaction, df: DataFrame) -> DataFrame:
        version = transaction.next_number(f"changes/{self.name}")
        return df.withColumn(_VERSION_COLUMN, lit(version).cast("bigint"))
