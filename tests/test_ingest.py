"""Tests for bundle flattening and the ingest job. Patients and malformed bodies are synthetic."""

import json
from datetime import date

import pytest

from carelake.jobs import ingest as ingest_job
from carelake.jobs.code_list import REJECTED_CODES, load_chronic_codes
from carelake.jobs.ingest import JSON_EXPORT, SKIPPED_BUNDLES, ingest, read_json_export
from carelake.jobs.layout import CHRONIC_CODES, raw_name
from carelake.operators.bundles import (
    compute_consolidation_stats,
    explode_bundles,
    extract_resource_id,
)
from carelake.operators.flatten import flatten
from carelake.sources.bundle_files import read_bundles
from carelake.sources.schemas import (
    MEDICATION_REQUESTS,
    OBSERVATIONS,
    PATIENTS,
    RAW_TABLES,
)
from tests.support import RUN_SETTINGS, column, make_df, collect_records


def make_bundle_json(*resources: dict) -> str:
    return json.dumps({"entry": [{"resource": resource} for resource in resources]})


def make_bundles_df(spark, *bodies: str):
    """Build a DataFrame with one completed bundle per body, for patients p0, p1 and so on."""
    rows = [
        {
            "bundle_id": i,
            "patient_id": f"p{i}",
            "query_status": "completed",
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    return make_df(spark, "fhir_bundles", rows)


def flatten_bundle(spark, table, body: str) -> list[dict]:
    return collect_records(
        flatten(explode_bundles(make_bundles_df(spark, body)), table).orderBy(
            "entry_index"
        )
    )


def sizes(lake) -> list[int]:
    return [lake.read(raw_name(table.name)).count() for table in RAW_TABLES]


@pytest.fixture
def bundles(spark):
    patient = {"resourceType": "Patient", "id": "p0"}
    old_obs = {"resourceType": "Observation", "id": "o1", "effectiveDateTime": "2020"}
    new_obs = {
        "resourceType": "Observation",
        "id": "o2",
        "effectiveDateTime": "2025-06-30T23:00:00",
    }
    multiline_body = make_bundle_json(patient).replace(", ", ",\r\n")
    return make_bundles_df(
        spark,
        make_bundle_json(patient, old_obs, new_obs, new_obs),
        make_bundle_json(patient)[:-3],
        multiline_body,
    )


def test_numbers_preserve_source_formatting(spark):
    literals = [
        "7.40",
        "7.0",
        "1e3",
        "-0",
        "12345678.90",
        "0.00010",
        "123456789012345678901",
    ]
    entry_template = '{"resource": {"resourceType": "Observation", "valueQuantity": {"value" : %s }}}'
    entries = ",".join(entry_template % literal for literal in literals)
    rows = flatten_bundle(spark, OBSERVATIONS, f'{{"entry": [{entries}]}}')
    assert [row["value_quantity"] for row in rows] == literals
    assert all(
        f'"value" : {literal} ' in row["_raw"] for row, literal in zip(rows, literals)
    )


def test_raw_resource_json_is_preserved_verbatim(spark):
    resource = (
        '{"resourceType": "Observation", "valueDecimal": 0.12345678901234567890123, "big": 1e400,'
        ' "status": "carelake-decimal:1.50", "note": "}]\\""}'
    )
    (row,) = flatten_bundle(
        spark, OBSERVATIONS, f'{{"entry": [{{"resource": {resource}}}]}}'
    )
    assert (row["_raw"], row["status"]) == (resource, "carelake-decimal:1.50")


def test_explode_bundles_rejects_trailing_content_and_string_resources(spark):
    patient = {"resourceType": "Patient"}
    bodies = [
        make_bundle_json(patient) + '],"closed":true} junk',
        make_bundle_json(patient) * 2,
        make_bundle_json(json.dumps(patient)),
    ]
    assert explode_bundles(make_bundles_df(spark, *bodies)).isEmpty()


@pytest.mark.parametrize("allowed", [True, False])
def test_duplicate_json_key_uses_last_value_regardless_of_session_config(
    spark, allowed
):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", allowed)
    body = make_bundle_json(
        {"resourceType": "Patient", "id": "p", "name": [{"family": "A", "again": "B"}]}
    )
    (row,) = flatten_bundle(session, PATIENTS, body.replace("again", "family"))
    assert (row["patient_id"], row["family_name"]) == ("p", "B")


def test_object_valued_ids_are_null_and_not_deduplicated(spark):
    bundles = make_bundles_df(
        spark, make_bundle_json(*[{"resourceType": "Patient", "id": {"a": 1}}] * 2)
    )
    resources = explode_bundles(bundles)
    assert (
        resources.select(extract_resource_id(resources["resource_json"])).collect()
        == [(None,)] * 2
    )
    assert compute_consolidation_stats(bundles).first()["dedup_removed"] == 0


def test_field_type_mismatch_does_not_affect_other_columns(spark):
    patient = {
        "name": {"family": "not in a list"},
        "gender": ["female"],
        "address": [{"city": {"text": "x"}, "state": "NY"}, 7],
        "birthDate": "1960",
        "resourceType": "Patient",
    }
    (row,) = flatten_bundle(spark, PATIENTS, make_bundle_json(patient))
    non_null_fields = {
        name: row[name] for name in PATIENTS.columns if row[name] is not None
    }
    assert non_null_fields == {
        "given_name": "",
        "birth_date": "1960",
        "state": "NY",
        "active": True,
    }
    assert json.loads(row["_raw"]) == patient


def test_patient_active_defaults_to_true_when_absent(spark):
    cases = [{}, {"active": False}, {"active": None}, {"active": "true"}]
    rows = flatten_bundle(
        spark,
        PATIENTS,
        make_bundle_json(*({"resourceType": "Patient", **fields} for fields in cases)),
    )
    assert [row["active"] for row in rows] == [True, False, None, None]


def test_rxnorm_coding_is_selected_regardless_of_position(spark):
    codings = [
        {"system": "ndc", "code": "1"},
        {"system": "RxNorm", "code": "2", "display": ""},
    ]
    request = {
        "resourceType": "MedicationRequest",
        "medicationCodeableConcept": {"coding": codings, "text": "from the label"},
    }
    (row,) = flatten_bundle(spark, MEDICATION_REQUESTS, make_bundle_json(request))
    assert (row["rxnorm_code"], row["medication_display"]) == ("2", "from the label")


def test_unicode_escaped_keys_are_decoded(spark):
    body = r'{"\u0065ntry": [null, {"resource": {"\u0069d": "p", "resourceType": "P\u0061tient"}}]}'
    (row,) = flatten_bundle(spark, PATIENTS, body)
    assert (row["entry_index"], row["patient_id"]) == (1, "p")


def test_ingest_appends_requested_patients_and_logs_skipped_bundles(
    spark, lake, bundles
):
    requested_patients = make_df(
        spark, "patient_requests", [{"patient_id": p} for p in ("p0", "p0", "p1", "P2")]
    )
    with lake.transaction() as transaction:
        report = ingest(transaction, bundles, RUN_SETTINGS.run_time, requested_patients)
    assert sizes(lake) == [1, 0, 3, 0, 0]
    assert column(report, "table_name", "n_after")["raw_observations"] == 3
    assert column(lake.read(SKIPPED_BUNDLES), "patient_id", "reason") == {
        "p1": "unreadable"
    }
    assert (
        lake.read("raw/raw_patients").first()["_ingested_at"] == "2025-07-01T12:00:00"
    )
    assert not lake.files.exists(f"{lake.root}/raw/raw_conditions")


def test_date_filter_drops_only_resources_dated_outside_range(lake, bundles):
    with lake.transaction() as transaction:
        ingest(transaction, bundles, RUN_SETTINGS.run_time, date_from=date(2025, 6, 30))
    assert sizes(lake) == [2, 0, 2, 0, 0]


def test_ingest_failure_on_one_table_rolls_back_all_tables(lake, bundles, monkeypatch):
    original_raw_rows = ingest_job.raw_rows

    def fail_on_observations(resources, table, ingested_at):
        if table == OBSERVATIONS:
            raise InterruptedError
        return original_raw_rows(resources, table, ingested_at)

    monkeypatch.setattr(ingest_job, "raw_rows", fail_on_observations)
    with pytest.raises(InterruptedError), lake.transaction() as transaction:
        ingest(transaction, bundles, RUN_SETTINGS.run_time)
    assert sizes(lake) == [0] * 5


def test_dry_run_reports_counts_without_committing(lake, bundles):
    version = lake.version()
    with lake.transaction() as transaction:
        report = ingest(transaction, bundles, RUN_SETTINGS.run_time, dry_run=True)
    assert column(report, "patient_id", "n_observations") == {"p0": 3, "p1": 0, "p2": 0}
    assert lake.version() == version


def test_json_export_overwrites_previous_export(spark, lake, bundles):
    for batch in (bundles, bundles.filter("patient_id = 'p2'")):
        with lake.transaction() as transaction:
            ingest(transaction, batch, RUN_SETTINGS.run_time, output="json")
    exported = read_json_export(spark, f"{lake.root}/{JSON_EXPORT}")
    assert all(path.endswith(".json") for path in exported.inputFiles())
    assert [row.resource_type for row in exported.collect()] == ["Patient"]
    patients = spark.read.json(f"{lake.root}/{JSON_EXPORT}/resource_type=Patient")
    assert collect_records(patients) == [{"id": "p0", "resourceType": "Patient"}]
    assert sizes(lake) == [0] * 5


def test_read_bundles_supports_one_json_file_per_patient(spark, tmp_path):
    body = json.dumps({"entry": [{"resource": {"resourceType": "Patient"}}]}, indent=2)
    (tmp_path / "p7.json").write_text(body)
    bundles_df = read_bundles(spark, str(tmp_path), "json")
    assert column(bundles_df, "patient_id", "body") == {"p7": body}
    assert explode_bundles(bundles_df).count() == 1


def test_load_chronic_codes_overwrites_table_and_reports_rejected_rows(lake, tmp_path):
    lines = [
        "icd10_code,condition_name,condition_category",
        'E11,"Sugar, ""type 2""",',
        ",nameless,x",
        "ELEVEN-LONG,x,x",
    ]
    (tmp_path / "codes.csv").write_text("\r\n".join(lines))
    for _ in range(2):
        with lake.transaction() as transaction:
            load_chronic_codes(transaction, str(tmp_path / "codes.csv"))
    assert lake.read(CHRONIC_CODES).collect() == [("E11", 'Sugar, "type 2"', None)]
    reasons = column(lake.read(REJECTED_CODES), "icd10_code", "reason")
    assert reasons == {None: "missing_code", "ELEVEN-LONG": "icd10_code_too_long"}
