"""Tests for exporting scores and merging prediction files."""

import csv
from datetime import date
from pathlib import Path

import pytest

from carelake.jobs import predictions
from carelake.jobs.layout import SCORES
from carelake.sources.schemas import PREDICTIONS_SCHEMA
from tests.support import (
    RUN_SETTINGS,
    assert_same_rows,
    column,
    make_df,
    collect_records,
)


def make_prediction(
    patient_id, score=0.5, flag=0, at="2025-07-01T09:00:00.000001"
) -> dict:
    return {
        "patient_id": patient_id,
        "condition_type": "diabetes",
        "gap_risk_score": score,
        "high_risk_flag": flag,
        "scored_at": at,
    }


def run_merge(lake, rows, run_date=RUN_SETTINGS.as_of):
    with lake.transaction() as transaction:
        return predictions.merge_predictions(
            transaction, make_df(lake.spark, PREDICTIONS_SCHEMA, rows), run_date
        )


def test_merge_upserts_valid_rows_and_rejects_invalid_rows(lake):
    run_merge(
        lake,
        [
            make_prediction(patient_id, 0.1, at="2026-01-01T00:00:00")
            for patient_id in "abc"
        ],
    )
    batch = [
        *[make_prediction("a", 0.9, 1)] * 2,
        make_prediction("a", 1.1),
        make_prediction("b", 0.2),
        make_prediction("b", 0.3),
        make_prediction("d"),
        make_prediction("e", flag=2),
        make_prediction("f", at=None),
        make_prediction("g", score="NaN"),
        make_prediction(""),
    ]
    merged = run_merge(lake, batch)
    assert {
        row.patient_id: (row.action, row.gap_risk_score) for row in merged.collect()
    } == {
        "a": ("updated", 0.9),
        "b": ("kept", 0.1),
        "c": ("kept", 0.1),
        "d": ("inserted", 0.5),
    }
    rejected = lake.read(predictions.REJECTED_PREDICTIONS).groupBy("reason").count()
    assert column(rejected, "reason", "count") == {
        "conflict": 2,
        "invalid_score": 2,
        "invalid_flag": 1,
        "missing_time": 1,
        "missing_key": 1,
    }

    scores_before_rerun = collect_records(lake.read(SCORES))
    run_merge(lake, batch)
    assert_same_rows(lake.read(SCORES), scores_before_rerun)


def test_rejected_rows_and_merge_log_are_retained_per_run_date(lake):
    first_date = date(2025, 7, 1)
    second_date = date(2025, 7, 2)
    for day in (first_date, second_date, second_date):
        run_merge(
            lake, [make_prediction("a"), make_prediction(f"bad on {day}", 1.5)], day
        )
    rejected = lake.read(predictions.REJECTED_PREDICTIONS).select(
        "run_date", "patient_id"
    )
    assert sorted(rejected.collect()) == [
        (day, f"bad on {day}") for day in (first_date, second_date)
    ]
    actions = column(lake.read(predictions.MERGE_LOG), "run_date", "action")
    assert actions == {first_date: "inserted", second_date: "updated"}


def test_read_predictions_raises_when_file_is_missing(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    for input_dir in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            predictions.read_predictions(spark, str(input_dir))


def test_export_overwrites_same_date_and_is_sorted_across_files(spark, lake):
    for count in (90, 40):
        rows = [
            make_prediction(f"p{n}", n * 7 % count / 100, False) for n in range(count)
        ]
        scores = make_df(spark, "stored_scores", rows).repartition(3)
        with lake.transaction() as transaction:
            predictions.export_predictions(transaction, scores, RUN_SETTINGS.as_of)
    export_dir = f"{lake.root}/exports/care_gap_predictions_20250701"
    files = sorted(Path(export_dir.removeprefix("file:")).rglob("*.csv"))
    csv_rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [float(row["gap_risk_score"]) for row in csv_rows] == [
        n / 100 for n in range(39, -1, -1)
    ]
