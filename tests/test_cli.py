"""End-to-end tests for the CLI commands, invoked as a scheduler would run them."""

import json

import pytest

from carelake.cli import main
from carelake.jobs.layout import SCORES
from carelake.sources.lake import Lake
from carelake.sources.tables import table_path

# A synthetic patient with diabetes whose latest HbA1c result is 200 days old on the run date.
SUBJECT = {"subject": {"reference": "Patient/p1"}}
RESOURCES = [
    {"resourceType": "Patient", "id": "p1", "birthDate": "1950"},
    {
        "resourceType": "Condition",
        "id": "c1",
        "clinicalStatus": {"coding": [{"code": "active"}]},
        "verificationStatus": {"coding": [{"code": "confirmed"}]},
        "code": {"coding": [{"system": "icd-10", "code": "E11"}]},
        **SUBJECT,
    },
    {
        "resourceType": "Observation",
        "id": "o1",
        "status": "final",
        "code": {"coding": [{"system": "loinc", "code": "4548-4"}]},
        "effectiveDateTime": "2024-12-13",
        **SUBJECT,
    },
]


def run(lake_root, command: str, *options: str) -> int:
    return main(
        [command, "--lake", str(lake_root), "--run-date", "2025-07-01", *options]
    )


def test_builds_and_validates_mart_from_json_with_custom_gap_days(spark, tmp_path):
    (tmp_path / "in").mkdir()
    bundle = {"entry": [{"resource": resource} for resource in RESOURCES]}
    (tmp_path / "in" / "p1.json").write_text(json.dumps(bundle))
    (tmp_path / "ids.csv").write_text("patient_id\np1\n")
    (tmp_path / "codes.csv").write_text(
        "icd10_code,condition_name,condition_category\nE11,,\n"
    )
    root = tmp_path / "lake"

    assert main(["init", "--lake", str(root)]) == 0
    assert (
        main(["load-codes", "--lake", str(root), "--csv", str(tmp_path / "codes.csv")])
        == 0
    )
    source_options = [
        "--bundles",
        str(tmp_path / "in"),
        "--patient-ids",
        str(tmp_path / "ids.csv"),
    ]
    assert run(root, "ingest", *source_options, "--bundle-format", "json") == 0
    assert run(root, "build", "--prefix", "from_cli", "--gap-days", "diabetes=180") == 0
    assert run(root, "build", "--prefix", "from_cli", "--models", "utilization") == 0
    assert main(["tidy", "--lake", str(root)]) == 0
    assert run(root, "check") == 0
    (gap,) = Lake(spark, root).read("analytics/care_gaps").collect()
    assert (gap.patient_id, gap.days_since_gap_obs, gap.gap_flag) == ("p1", 200, True)
    assert gap.n_chronic_conditions == 1


def test_failed_checks_return_nonzero_exit_code(loaded_lake):
    assert run(loaded_lake.root, "check", "--suite", "staging") == 1


def test_merge_defaults_to_predictions_exported_by_training(lake, tables):
    with pytest.raises(LookupError):
        run(lake.root, "merge")
    outcomes_path = table_path(tables, "gap_outcomes")
    assert run(lake.root, "train", "--outcomes", outcomes_path, "--trees", "2") == 0
    assert run(lake.root, "merge") == 0
    assert not lake.read(SCORES).isEmpty()


def test_single_class_training_fails_without_overwriting_scores(
    loaded_lake, tables, tmp_path
):
    outcomes_df = loaded_lake.spark.read.parquet(table_path(tables, "gap_outcomes"))
    outcomes_df.filter("gap_closed_30d = 0").write.parquet(
        single_class_path := str(tmp_path / "outcomes")
    )
    score_dirs = loaded_lake.folders(SCORES)
    options = ["--outcomes", single_class_path, "--trees", "2", "--no-cross-validate"]
    assert run(loaded_lake.root, "train", *options) == 1
    assert run(loaded_lake.root, "score") == 1
    assert loaded_lake.folders(SCORES) == score_dirs


def test_strict_tracking_fails_on_rejected_batch(lake, tables):
    events_path = table_path(tables, "product_events")
    assert run(lake.root, "track", "--strict", "--events", events_path) == 1


def test_worklist_logs_when_patient_limit_is_exceeded(loaded_lake, caplog):
    assert run(loaded_lake.root, "worklist", "--max-patients", "7") == 0
    worklist_df = loaded_lake.spark.read.csv(
        f"{loaded_lake.root}/worklists/stale_patients_20250701"
    )
    assert (
        worklist_df.count() == 1 + 7
        and "stale patients exceed the limit of 7" in caplog.text
    )


def test_query_writes_result_to_parquet(spark, tables, tmp_path):
    output_path = str(tmp_path / "audit")
    assert (
        main(["query", "time_text_audit", "--data", tables, "--to", output_path]) == 0
    )
    assert spark.read.parquet(output_path).count() == 7
