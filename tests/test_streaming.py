"""Tests that streams match batch results despite out-of-order input, a restart and a crash."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from carelake.jobs import tracking
from carelake.jobs.ingest import SKIPPED_BUNDLES
from carelake.jobs.layout import SCORES, raw_name
from carelake.jobs.warehouse import stored_models
from carelake.operators import bundles, staging, stays, usage
from carelake.operators.events import CONSOLIDATED, RETRIEVED, validate_events
from carelake.operators.flatten import flatten
from carelake.operators.scores import (
    filter_invalid_predictions,
    get_latest_scores,
    filter_valid_predictions,
)
from carelake.settings import RunSettings
from carelake.sources.csv_files import WRITE_OPTIONS
from carelake.sources.lake import Lake, Snapshot, Transaction
from carelake.sources.schemas import RAW_TABLES
from carelake.sources.tables import read_table, table_path
from carelake.streaming import clinical, events, scores
from carelake.streaming.catalog import STREAMS, compact_tables
from tests.support import RUN_SETTINGS, assert_same_rows, column, make_df


class CrashingLake(Lake):
    """Lake that raises after committing a micro-batch, before Spark checkpoints it as complete."""

    def _commit(self, before: dict, after: dict) -> None:
        super()._commit(before, after)
        raise InterruptedError


def replay_stream(lake: Lake, tables_dir: str, stream_name: str, work_dir: Path):
    """Replay the stream's input in three shuffled batches and return the full input."""
    stream = STREAMS[stream_name]
    spark = lake.spark
    landing_dir = str(work_dir / "landing")
    table = pq.read_table(table_path(tables_dir, stream.source))
    shuffled_indices = random.Random(2).sample(range(len(table)), len(table))

    def write_batch(batch_index: int) -> None:
        path = str(work_dir / f"part{batch_index}.parquet")
        pq.write_table(table.take(shuffled_indices[batch_index::3]), path)
        writer = (
            spark.read.parquet(path).write.mode("append").format(stream.file_format)
        )
        if stream.file_format == "csv":
            writer = writer.options(**WRITE_OPTIONS).partitionBy("run_date")
        writer.save(landing_dir)

    write_batch(0)
    stream.start(lake, landing_dir, RUN_SETTINGS).awaitTermination()
    write_batch(1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        stream.start(
            CrashingLake(spark, lake.root), landing_dir, RUN_SETTINGS
        ).awaitTermination()
    write_batch(2)
    stream.start(Lake(spark, lake.root), landing_dir, RUN_SETTINGS).awaitTermination()
    return read_table(spark, tables_dir, stream.source)


def test_bundles_stream_matches_batch(lake, tables, tmp_path):
    source_df = replay_stream(lake, tables, "bundles", tmp_path)
    for table in RAW_TABLES:
        expected_df = flatten(bundles.explode_bundles(source_df), table).select(
            *table.columns, "_raw"
        )
        assert_same_rows(
            lake.read(raw_name(table.name)).drop("_ingested_at"), expected_df
        )
    skipped_df = bundles.find_skipped_bundles(bundles.explode_bundle_entries(source_df))
    assert_same_rows(lake.read(SKIPPED_BUNDLES), skipped_df)


def test_patients_stream_matches_batch(lake, tables, tmp_path):
    source_df = replay_stream(lake, tables, "patients", tmp_path)
    assert_same_rows(
        clinical.CURRENT_PATIENTS.read(lake),
        staging.get_latest_patients(source_df, RUN_SETTINGS),
    )


def test_diagnoses_stream_matches_batch(loaded_lake, tables, tmp_path):
    replay_stream(loaded_lake, tables, "diagnoses", tmp_path)
    expected_df = stored_models(loaded_lake, RUN_SETTINGS).dedup_conditions
    assert_same_rows(clinical.CURRENT_DIAGNOSES.read(loaded_lake), expected_df)


def test_gap_status_stream_matches_batch(loaded_lake, tables, tmp_path):
    replay_stream(loaded_lake, tables, "gap-status", tmp_path)
    status_df = clinical.GAP_STATUS.read(loaded_lake).drop("n_qualifying_rows")
    assert_same_rows(
        status_df,
        stored_models(loaded_lake, RUN_SETTINGS).care_gaps.select(*status_df.columns),
    )


def test_subsequent_gap_status_batch_reads_only_new_rows(
    spark, loaded_lake, tables, tmp_path, monkeypatch
):
    stream = STREAMS["gap-status"]
    landing_dir = str(tmp_path / "landing")
    writer = read_table(spark, tables, stream.source).limit(50).write.mode("append")
    writer.parquet(landing_dir)
    stream.start(loaded_lake, landing_dir, RUN_SETTINGS).awaitTermination()
    compact_tables(loaded_lake)

    writer.parquet(landing_dir)
    monkeypatch.setattr(Transaction, "read", None)
    query = stream.start(loaded_lake, landing_dir, RUN_SETTINGS)
    query.awaitTermination()
    observations_progress, gaps_progress = query.lastProgress.sources
    assert observations_progress.numInputRows <= 50 and gaps_progress.numInputRows == 0


def test_readmissions_stream_matches_batch(lake, tables, tmp_path):
    source_df = replay_stream(lake, tables, "readmissions", tmp_path)
    expected_df = stays.count_readmissions(
        stays.filter_recent_stays(staging.stage_encounters(source_df, RUN_SETTINGS))
    )
    assert_same_rows(clinical.READMISSIONS.read(lake), expected_df)


@pytest.mark.parametrize(
    "name, table, model, figure",
    [
        ("patients", clinical.CURRENT_PATIENTS, "stage_patients", "age_years"),
        ("gap-status", clinical.GAP_STATUS, "care_gaps", "days_since_gap_obs"),
        (
            "readmissions",
            clinical.READMISSIONS,
            "patient_utilization",
            "ip_30d_readmissions",
        ),
    ],
)
def test_restart_with_later_run_date_recomputes_table(
    spark, loaded_lake, tables, tmp_path, name, table, model, figure
):
    stream = STREAMS[name]
    landing_dir = str(tmp_path / "landing")
    read_table(spark, tables, stream.source).write.parquet(landing_dir)
    later_settings = RunSettings.for_date(date(2026, 1, 1))
    for settings in (RUN_SETTINGS, later_settings):
        stream.start(loaded_lake, landing_dir, settings).awaitTermination()
    actual_df, expected_df = (
        df.select("patient_id", figure).filter(col(figure) != 0)
        for df in (
            table.read(loaded_lake),
            stored_models(loaded_lake, later_settings).get(model),
        )
    )
    assert_same_rows(actual_df, expected_df)


def test_scores_stream_matches_batch(loaded_lake, tables, tmp_path):
    predictions_df = replay_stream(loaded_lake, tables, "scores", tmp_path)
    candidates_df = filter_valid_predictions(predictions_df).unionByName(
        loaded_lake.read(SCORES), True
    )
    assert_same_rows(
        scores.LIVE_SCORES.read(loaded_lake), get_latest_scores(candidates_df)
    )
    assert_same_rows(
        loaded_lake.read(scores.QUARANTINED_PREDICTIONS),
        filter_invalid_predictions(predictions_df),
    )


def test_events_stream_matches_batch(lake, tables, tmp_path):
    validated_df = validate_events(replay_stream(lake, tables, "events", tmp_path))
    tracked_df = lake.read(tracking.TRACKED_EVENTS).select("event_id", "missing")
    assert_same_rows(
        tracked_df, validated_df.filter("is_known").select("event_id", "missing")
    )
    unknown_df = lake.read(tracking.UNKNOWN_EVENTS).select("event_id")
    assert_same_rows(unknown_df, validated_df.filter("NOT is_known").select("event_id"))


def test_hourly_usage_stream_matches_batch(lake, tables, tmp_path):
    source_df = replay_stream(lake, tables, "hourly-usage", tmp_path)
    expected_df = usage.count_hourly_events(
        usage.assign_hourly_windows(source_df.distinct())
    )
    assert_same_rows(events.HOURLY_COUNTS.read(lake), expected_df)


def test_followups_stream_matches_batch(lake, tables, tmp_path):
    source_df = replay_stream(lake, tables, "followups", tmp_path)
    expected_df = usage.match_retrieval_followups(
        usage.select_record_events(source_df, [RETRIEVED, CONSOLIDATED])
    )
    assert_same_rows(events.FOLLOWUPS.read(lake), expected_df)


def _make_row_for_day(day: int) -> dict:
    """Build a synthetic row compatible with any stream's input schema."""
    timestamp = f"{date(2025, 1, 1) + timedelta(day)}T09:00:00"
    stay = {"patient_id": f"p{day % 3}", "status": "finished", "class_code": "IMP"}
    properties_json = json.dumps(dict.fromkeys(usage.RECORD_KEY, "x"))
    event = {"event_id": day, "event_name": RETRIEVED, "properties": properties_json}
    return (
        stay
        | event
        | dict.fromkeys(["period_start", "occurred_at", "received_at"], timestamp)
    )


@pytest.mark.parametrize("name, most_files", [("events", 0), ("readmissions", 11)])
def test_micro_batches_read_bounded_file_count_without_replacing_tables(
    spark, lake, tmp_path, monkeypatch, name, most_files
):
    stream = STREAMS[name]
    landing_dir = str(tmp_path / "landing")
    file_counts = []

    def read_and_count_files(self, *args):
        df = Snapshot.read(self, *args)
        file_counts.append(len(df.inputFiles()))
        return df

    for first_day in range(0, 40, 10):
        df = make_df(
            spark,
            stream.source,
            map(_make_row_for_day, range(first_day, first_day + 10)),
        )
        df.write.mode("append").option("maxRecordsPerFile", 1).parquet(landing_dir)
        with monkeypatch.context() as patch:
            patch.setattr(Transaction, "read", read_and_count_files)
            patch.delattr(Transaction, "replace")
            stream.start(
                lake, landing_dir, RUN_SETTINGS, files_per_batch=1
            ).awaitTermination()
        compact_tables(lake)
    assert len(file_counts) >= 40 and max(file_counts) <= most_files


def test_followup_window_is_zero_to_ten_minutes_inclusive(spark):
    retrievals = {
        1: "08:59:59.999999",
        2: "09:00:00",
        3: "09:10:00",
        4: "09:10:00.000001",
    }
    consolidations = {8: "09:10:00", 7: "09:10:00"}
    rows = [
        {
            "event_id": event_id,
            "event_name": name,
            "occurred_at": f"2025-06-30T{event_time}",
        }
        for name, event_times in (
            (RETRIEVED, retrievals),
            (CONSOLIDATED, consolidations),
        )
        for event_id, event_time in event_times.items()
    ]
    events_df = make_df(
        spark, "event_id bigint, event_name string, occurred_at timestamp_ntz", rows
    )
    record_key_columns = dict.fromkeys(usage.RECORD_KEY, lit("x"))
    matched_df = usage.match_retrieval_followups(
        events_df.withColumns(record_key_columns)
    )
    followup_by_retrieval = column(
        matched_df, "retrieval_event_id", "consolidation_event_id"
    )
    assert followup_by_retrieval == {1: None, 2: 7, 3: 7, 4: None}
