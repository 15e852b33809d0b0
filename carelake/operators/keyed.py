"""Generic key-based DataFrame operators. Each reduces its input before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, struct, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, without re-evaluating a costly expression in later filters.

    Catalyst inlines a projected expression into every filter it pushes down, but cannot do so past
    a generator. The expression therefore runs once, only on rows that pass other columns' filters.
    """
    return rows.withColumn(name, explode(array(value)))


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` ascending with nulls last.

    The remaining columns break ties, so the result never depends on row order. ``count_as`` names
    an optional column with the row count per key. Using an aggregate instead of a window means a
    hot key shuffles only one row per map task, and streaming DataFrames are supported.
    """
    sort_names = [sort_col for sort_col in order_by if isinstance(sort_col, str)]
    value_cols = [name for name in rows.columns if name not in keys]
    sort_fields = []
    for index, sort_col in enumerate(order_by):
        sort_fields.append(isnull(sort_col).alias(f"_missing{index}"))
        sort_fields.append(
            sort_col if isinstance(sort_col, str) else sort_col.alias(f"_rank{index}")
        )
    candidate = struct(
        *sort_fields, *[name for name in value_cols if name not in sort_names]
    )
    count_cols = [count("*").alias(count_as)] if count_as else []
    return (
        rows.groupBy(*keys)
        .agg(F.min(candidate).alias("_best"), *count_cols)
        .select(
            *[name if name in keys else f"_best.{name}" for name in rows.columns],
            *([count_as] if count_as else []),
        )
    )


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    distinct_col: str,
    distinct: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count distinct non-null ``distinct_col`` values per key for each predicate in ``distinct``.

    ``maxima`` and ``sums`` are computed over all rows. Multiple ``count(distinct ...)`` calls would
    duplicate each row per predicate. Instead, rows are pre-aggregated to one set of flags per key
    and value, which also distributes a hot key across tasks by its distinct values.
    """
    maxima, sums = maxima or {}, sums or {}
    pre_aggregated = rows.groupBy(*keys, distinct_col).agg(
        *[F.max(value).alias(name) for name, value in {**distinct, **maxima}.items()],
        *[F.sum(value).alias(name) for name, value in sums.items()],
    )
    return pre_aggregated.groupBy(*keys).agg(
        *[count(when(col(name), col(distinct_col))).alias(name) for name in distinct],
        *[F.max(name).alias(name) for name in maxima],
        *[F.sum(name).alias(name) for name in sums],
    )


def find_unmatched_values(rows: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` that have no match in ``parent``."""
    child_values, parent_values = (
        table.select(column).dropna().distinct() for table in (rows, parent)
    )
    return child_values.join(parent_values, column, "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing rows with matching keys and adding the rest.

    Keys must be unique in ``source``. Key comparison is null-safe.
    """
    source_keys = source.select(*[col(key).alias(f"_new_{key}") for key in keys])
    join_conditions = [col(key).eqNullSafe(col(f"_new_{key}")) for key in keys]
    return target.join(source_keys, join_conditions, "left_anti").unionByName(source)
