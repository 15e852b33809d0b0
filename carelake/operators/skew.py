"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from carelake.session import materialize
from carelake.sources.files import HadoopFileSystem

# A lookup is broadcast only if its Parquet files are no larger than this.
BROADCAST_BYTES = 8 * 1024 * 1024

# Keys with at least this share of the rows are salted, so there are at most 2,000 hot keys.
HOT_KEY_SHARE = 0.0005

# A frequent-items sketch of this size has an error below 0.025% of the row count.
_SKETCH_ITEMS = 10_000

# Per-task sketches are merged in parallel groups before the final aggregation. Each group emits
# only its top items, which undercounts any value by less than 0.025% of the rows.
_SKETCH_GROUPS, _ITEMS_PER_GROUP = 256, 4000


def find_heavy_hitters(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Find values in at least ``min_share`` of the rows: ``item``, ``approx_rows``, ``all_rows``.

    A single pass builds a fixed-size sketch per task; the input values are never shuffled.
    """
    sketch_group = spark_partition_id() % _SKETCH_GROUPS
    top_k = call_function(
        "approx_top_k", "value", lit(_ITEMS_PER_GROUP), lit(_SKETCH_ITEMS)
    )
    return (
        df.select(value.alias("value"), sketch_group.alias("group"))
        .groupBy("group")
        .agg(top_k.alias("top"), count("*").alias("rows"))
        .agg(flatten(collect_list("top")).alias("top"), F.sum("rows").alias("all_rows"))
        .select(inline("top").alias("item", "rows"), "all_rows")
        .groupBy("item", "all_rows")
        .agg(F.sum("rows").alias("approx_rows"))
        .filter(col("approx_rows") >= col("all_rows") * min_share)
        .select("item", "approx_rows", "all_rows")
    )


class SkewAwareLookup:
    """A lookup table with one row per key, for joins with potentially skewed DataFrames.

    The table is materialized once and its size measured. A small table is broadcast to avoid a
    shuffle. A large one uses a shuffle join, with hot keys salted across all tasks.
    Join keys are compared with null-safe equality.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        self.stored = materialize(table)
        self.is_small = _stored_bytes(self.stored) <= broadcast_bytes
        self._keys = list(keys)
        self._own_keys = [f"_lookup_{key}" for key in keys]
        self._table = self.stored.withColumnsRenamed(
            dict(zip(self._keys, self._own_keys))
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key exists in the lookup table."""
        return self.join(df, "left_semi")

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` (left side) to the lookup table: inner, left, left_semi or left_anti."""
        join_conditions = [
            col(a).eqNullSafe(col(b)) for a, b in zip(self._keys, self._own_keys)
        ]
        if self.is_small:
            return df.join(broadcast(self._table), join_conditions, how).drop(
                *self._own_keys
            )

        key_hash = xxhash64(*self._keys)
        hot_hashes = [
            row["item"]
            for row in find_heavy_hitters(df, key_hash, HOT_KEY_SHARE).collect()
        ]
        n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Salt by input partition id so that identical rows are also spread across tasks.
        salt = when(
            key_hash.isin(hot_hashes), spark_partition_id() % n_salts
        ).otherwise(0)
        max_salt = when(
            xxhash64(*self._own_keys).isin(hot_hashes), n_salts - 1
        ).otherwise(0)
        replicated_df = self._table.withColumn(
            "_lookup_salt", explode(sequence(lit(0), max_salt))
        )
        return (
            df.withColumn("_salt", salt)
            .join(
                replicated_df,
                [*join_conditions, col("_salt") == col("_lookup_salt")],
                how,
            )
            .drop("_salt", "_lookup_salt", *self._own_keys)
        )


def _stored_bytes(df: DataFrame) -> int:
    directories = {unquote(path).rsplit("/", 1)[0] for path in df.inputFiles()}
    return sum(map(HadoopFileSystem(df.sparkSession).size, directories))
