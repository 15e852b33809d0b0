"""Skew-resistant window functions for groups of any size.

A standard window sorts an entire group in one task. These functions use a distributed sort, split
the sorted rows into bounded chunks and evaluate the window within each chunk. Only per-chunk
summaries cross chunk boundaries. The results match those of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from carelake.session import materialize

SortKeys = Sequence[str | Column]

ROWS_PER_PIECE = 50_000


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value``; ``combine`` merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum. ``value`` must not be null."""
    return RunningAggregate(value, F.sum, lambda acc, x: coalesce(acc + x, x))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Range-partition and sort, adding ascending row (``_place``) and chunk (``_piece``) ids.

    The remaining columns break ties, so a retried task assigns the same ids.
    Identical rows are split by their input partition.
    """
    total_order = [*keys, *order_by, *df.columns]
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*total_order, "_origin")
        .sortWithinPartitions(*total_order)
        .select(*df.columns, monotonically_increasing_id().alias("_place"))
        .withColumn("_piece", expr(f"_place DIV {ROWS_PER_PIECE}"))
    )


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: SortKeys, column: str, name: str
) -> DataFrame:
    """Add ``name``, the value of ``column`` in the group's previous row (``lag``)."""
    chunk_window = Window.partitionBy(*keys, "_piece").orderBy("_place")
    is_first = col("_is_first")
    is_last = col("_is_last")
    # A group's chunk boundary rows share one window partition; interior rows stay split by chunk.
    interior_chunk_id = when(~is_first & ~is_last, col("_piece"))
    boundary_window = Window.partitionBy(*keys, interior_chunk_id).orderBy("_place")
    return (
        _range_partition(df, keys, order_by)
        .withColumns(
            {
                name: lag(column).over(chunk_window),
                "_is_first": lag("_place").over(chunk_window).isNull(),
                "_is_last": lead("_place").over(chunk_window).isNull(),
            }
        )
        .withColumn(
            name, when(is_first, lag(column).over(boundary_window)).otherwise(col(name))
        )
        .select(*df.columns, name)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortKeys,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add each running aggregate, plus its value over the whole group as ``<name>_overall``."""
    # Range partition boundaries are sampled, so materialize the result before using it twice.
    chunked_df = materialize(_range_partition(df, keys, order_by))
    chunk_key = struct(*keys, "_piece").alias("_stretch")

    group_window = Window.partitionBy(*keys).orderBy("_piece")
    prior_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_summary_df = (
        chunked_df.groupBy(*keys, "_piece")
        .agg(
            *[
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            ]
        )
        .select(
            chunk_key,
            *[
                spec.aggregate(col(name)).over(frame).alias(alias)
                for name, spec in aggregates.items()
                for frame, alias in (
                    (prior_frame, f"_earlier_{name}"),
                    (full_frame, f"{name}_overall"),
                )
            ],
        )
    )

    chunk_window = Window.partitionBy("_stretch").orderBy("_place")
    running_frame = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = chunked_df.select("*", chunk_key).withColumns(
        {
            name: spec.aggregate(spec.value).over(running_frame)
            for name, spec in aggregates.items()
        }
    )
    return partial_df.join(chunk_summary_df, "_stretch").select(
        *df.columns,
        *[
            spec.combine(col(f"_earlier_{name}"), col(name)).alias(name)
            for name, spec in aggregates.items()
        ],
        *[f"{name}_overall" for name in aggregates],
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortKeys, name: str
) -> DataFrame:
    """Add ``name``, the 1-based ``row_number`` within each group, as a bigint."""
    numbered_df = with_running_aggregates(
        df, keys, order_by, {name: running_sum(lit(1))}
    )
    return numbered_df.drop(f"{name}_overall")
