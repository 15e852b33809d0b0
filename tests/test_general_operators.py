"""Test that the skew-resistant operators match their standard one-task-per-group equivalents."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lag,
    row_number,
    spark_partition_id,
    when,
)

from carelake.operators import ordered
from carelake.operators.keyed import deduplicate_by_key, aggregate_by_key, upsert
from carelake.operators.skew import SkewAwareLookup
from carelake.session import materialize
from tests.support import assert_same_rows, column, make_df


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed DataFrame in which about half the rows share a hot key and a third are identical."""
    rng = random.Random(5)
    records = [
        {
            "key": rng.choice(["hot", "hot", None, "", "a", f"k{rng.randrange(40)}"]),
            "rank": rng.choice([None, *range(30)]),
            "value": rng.randrange(5),
        }
        for _ in range(600)
    ]
    records += [{"key": "hot", "rank": 7, "value": 3}] * 300
    return materialize(
        make_df(spark, "key string, rank int, value int", records).repartition(8)
    )


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_PIECE", 7)


def sort_order():
    return [desc_nulls_last("rank"), asc("value")]


def reference_window():
    return Window.partitionBy("key").orderBy(*sort_order())


def test_with_lag_matches_window_lag(rows):
    assert_same_rows(
        ordered.with_lag(rows, ["key"], sort_order(), "rank", "before"),
        rows.withColumn("before", lag("rank").over(reference_window())),
    )


def test_with_row_number_matches_window_row_number(rows):
    assert_same_rows(
        ordered.with_row_number(rows, ["key"], sort_order(), "place"),
        rows.withColumn("place", row_number().over(reference_window())),
    )


def test_running_aggregates_match_window_aggregates(rows):
    sparse_rank = when(col("rank") % 11 == 0, col("rank"))
    aggregates = {
        "total": ordered.running_sum(col("value")),
        "low": ordered.running_min(sparse_rank),
    }
    running_window = reference_window().rowsBetween(Window.unboundedPreceding, 0)
    expected = rows.select(
        "*",
        F.sum("value").over(running_window).alias("total"),
        F.min(sparse_rank).over(running_window).alias("low"),
        F.sum("value").over(Window.partitionBy("key")).alias("total_overall"),
        F.min(sparse_rank).over(Window.partitionBy("key")).alias("low_overall"),
    )
    assert_same_rows(
        ordered.with_running_aggregates(rows, ["key"], sort_order(), aggregates),
        expected,
    )


def test_deduplicate_by_key_matches_first_row_of_window(rows):
    expected = (
        rows.withColumn("n", count("*").over(Window.partitionBy("key")))
        .withColumn("place", row_number().over(reference_window()))
        .filter("place = 1")
        .drop("place")
    )
    assert_same_rows(
        deduplicate_by_key(rows, ["key"], [-col("rank"), "value"], "n"), expected
    )


def test_aggregate_by_key_matches_group_by_with_count_distinct(rows):
    is_high = col("value") > 2
    assert_same_rows(
        aggregate_by_key(
            rows,
            ["key"],
            "rank",
            {"n": is_high},
            {"top": rows.value},
            {"sum": rows.value},
        ),
        rows.groupBy("key").agg(
            count_distinct(when(is_high, rows.rank)).alias("n"),
            F.max("value").alias("top"),
            F.sum("value").alias("sum"),
        ),
    )


@pytest.fixture(scope="module")
def labels(spark):
    keys = ["hot", None, "a", "k1", "unused"]
    return make_df(
        spark, "key string, label string", [{"key": k, "label": repr(k)} for k in keys]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["salted", "broadcast"])
def test_lookup_matches_null_safe_join(rows, labels, how, broadcast_bytes):
    renamed = labels.withColumnRenamed("key", "other")
    expected = rows.join(renamed, col("key").eqNullSafe(col("other")), how).drop(
        "other"
    )
    assert_same_rows(
        SkewAwareLookup(labels, ["key"], broadcast_bytes).join(rows, how), expected
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark, rows, labels):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = SkewAwareLookup(labels, ["key"], broadcast_bytes=0).join(rows)
        key_partitions = joined.select("key", spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    hot_key_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == "hot"
    )
    assert max(hot_key_counts.values()) < 0.6 * hot_key_counts.total()


def test_upsert_updates_inserts_and_keeps_unmatched_rows(spark):
    def make_table(values):
        return make_df(
            spark, "k string, v int", [{"k": k, "v": v} for k, v in values.items()]
        )

    merged = upsert(
        make_table({"a": 1, "b": 1, None: 1}),
        make_table({"b": 2, "c": 2, None: 2}),
        ["k"],
    )
    assert merged.count() == 4
    assert column(merged, "k", "v") == {"a": 1, "b": 2, "c": 2, None: 2}
