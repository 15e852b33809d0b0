"""Tests for lake transactions, CSV I/O and shared scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from carelake.jobs.maintenance import merge_small_folders
from carelake.session import (
    map_concurrently,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from carelake.sources.csv_files import (
    read_csv,
    read_csv_strictly,
    read_patient_ids,
    write_csv,
)
from carelake.sources.lake import ConcurrentWriteError, Lake
from carelake.streaming.live_table import LiveTable
from tests.support import assert_same_rows, column, make_df


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_writes_become_visible_atomically_on_commit(spark, lake):
    with lake.transaction() as transaction:
        transaction.append("a", spark.range(2))
        transaction.replace("b", spark.range(3))
        transaction.mark("progress", 7)
        assert ids(transaction.read("a")) == [0, 1]
        assert not lake.has("a") and lake.marker("progress") is None
    reopened_lake = Lake(spark, lake.root)
    assert (ids(reopened_lake.read("b")), reopened_lake.marker("progress")) == (
        [0, 1, 2],
        7,
    )


def test_aborted_transaction_leaves_table_unchanged(spark, lake):
    with lake.transaction() as transaction:
        transaction.replace("a", spark.range(2))
    with pytest.raises(InterruptedError), lake.transaction() as transaction:
        transaction.replace("a", spark.range(9))
        raise InterruptedError
    assert ids(lake.read("a")) == [0, 1]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, lake):
    with lake.transaction() as transaction:
        transaction.replace("a", spark.range(2))
    snapshot_df = lake.read("a")
    with lake.transaction() as transaction:
        transaction.replace("a", snapshot_df.select((col("id") + 10).alias("id")))
    assert (ids(snapshot_df), ids(lake.read("a"))) == ([0, 1], [10, 11])
    assert lake.folders_in_use() == {lake.location("a")}


def test_concurrent_writers_conflict_only_on_same_table(spark, lake):
    other_lake = Lake(spark, lake.root)
    with lake.transaction() as first_txn, other_lake.transaction() as second_txn:
        first_txn.replace("a", spark.range(1))
        second_txn.replace("b", spark.range(2))
    assert (ids(lake.read("a")), ids(lake.read("b"))) == ([0], [0, 1])

    with pytest.raises(ConcurrentWriteError), lake.transaction() as first_txn:
        first_txn.replace("a", spark.range(5))
        with other_lake.transaction() as second_txn:
            second_txn.append("a", spark.range(7, 8))
    assert ids(lake.read("a")) == [0, 7]


def test_dropping_superseded_rows_preserves_upsert_results(spark, lake):
    table, expected = LiveTable("t", ["k"]), {}
    for version, keys in enumerate([["a", None], ["a", "b"], [None], ["b", "c"]]):
        updates_df = make_df(
            spark, "k string, v int", [{"k": key, "v": version} for key in keys]
        )
        with lake.transaction() as transaction:
            table.upsert(transaction, updates_df)
            if version == 2:
                table.drop_superseded(transaction)
        expected |= dict.fromkeys(keys, version)
        assert table.read(lake).count() == len(expected)
        assert column(table.read(lake), "k", "v") == expected
    assert lake.read("t").count() == 5


def test_small_folders_are_merged_within_their_partitions(spark, lake):
    with lake.transaction() as transaction:
        for start in (0, 4, 8):
            transaction.append("plain", spark.range(start, start + 4))
            transaction.append("parted", spark.range(start, start + 4), col("id") % 2)
        merge_small_folders(transaction, "plain")
        merge_small_folders(transaction, "parted")
    assert (len(lake.folders("plain")), len(lake.folders("parted"))) == (1, 2)
    assert ids(lake.read("plain")) == ids(lake.read("parted")) == list(range(12))
    assert ids(lake.read("parted", [1])) == [1, 3, 5, 7, 9, 11]


def test_replace_partitions_overwrites_only_specified_partitions(spark, lake):
    df = spark.range(6).withColumn("day", col("id") % 3)
    with lake.transaction() as transaction:
        transaction.replace_partitions("t", df, "day", [0, 1, 2])
        transaction.replace_partitions("t", df.filter("id = 1"), "day", [1, 2])
    assert ids(lake.read("t")) == [0, 1, 3]


def test_append_rejects_schema_mismatch(spark, lake):
    with pytest.raises(
        ValueError, match="do not fit"
    ), lake.transaction() as transaction:
        transaction.append("raw/raw_patients", spark.range(1))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "", " ", " a ", '"', 'a,"b"', "a\nb", "a\r\nb", "a\rb"]
    texts += ["a\\", "\\N", "#a", "Åsa😀"]
    schema = "text string, at timestamp_ntz, score double"
    rows = [
        {"text": text, "at": "2025-03-09T02:30:00.000001", "score": 1 / 3}
        for text in texts
    ]
    expected_df = make_df(spark, schema, [*rows, {}])
    write_csv(expected_df, str(tmp_path / "csv"))
    for read in (read_csv, read_csv_strictly):
        assert_same_rows(read(spark, str(tmp_path / "csv"), schema), expected_df)


def test_large_patient_id_file_is_read_into_multiple_partitions(spark, tmp_path):
    path = tmp_path / "ids.csv"
    path.write_text(
        "patient_id\n" + "".join(f"{number:060}\n" for number in range(100_000))
    )
    ids_df = read_patient_ids(spark, str(path))
    assert ids_df.rdd.getNumPartitions() > 1 and ids_df.distinct().count() == 100_000


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_drops_only_tables_created_in_scope(spark, lake):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = map_concurrently(spark, materialize, [spark.range(3)])
    assert not any(map(lake.files.exists, scoped_df.inputFiles()))
    assert ids(unscoped_df) == [0, 1, 2]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
