"""Boundary tests for the clinical rules, using synthetic patients and hand-computed results."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from carelake.models import ClinicalModels
from carelake.operators import gap_review, history, stays
from carelake.operators.identity import build_identity_clusters
from carelake.session import materialize
from tests.support import RUN_SETTINGS, column, make_df


def build_models(spark, settings=RUN_SETTINGS, **tables) -> ClinicalModels:
    """Build models from raw rows, defaulting `raw_patients` to one record per patient ID."""
    patient_ids = {row["patient_id"] for rows in tables.values() for row in rows}
    tables.setdefault(
        "raw_patients", [{"patient_id": patient} for patient in patient_ids]
    )
    tables["chronic_codes"] = [{"icd10_code": "E11"}] * 2
    return ClinicalModels(
        lambda name: make_df(spark, name, tables.get(name, [])), settings
    )


def diagnosis(patient, code="E11", onset=None, system="icd-10-cm") -> dict:
    return {
        "condition_id": f"{patient}/{code}/{onset}",
        "patient_id": patient,
        "clinical_status": "Active",
        "verification_status": "confirmed",
        "code_system": system,
        "code": code,
        "onset_datetime": onset,
    }


def make_hba1c_observation(patient, effective_at, status="final") -> dict:
    return {
        "patient_id": patient,
        "status": status,
        "loinc_code": "4548-4",
        "effective_datetime": str(effective_at),
    }


def make_encounter(patient, class_code, start, end=None, **columns) -> dict:
    return {
        "encounter_id": f"{patient}/{start}",
        "patient_id": patient,
        "status": "finished",
        "class_code": class_code,
        "period_start": start,
        "period_end": end,
        **columns,
    }


def make_medication_request(patient, drug, authored_on=None) -> dict:
    return {
        "medication_request_id": f"{patient}/{drug}",
        "patient_id": patient,
        "status": "active",
        "intent": "order",
        "medication_display": drug,
        "authored_on": authored_on,
    }


def test_patient_deduplication_keeps_latest_record_including_nulls(spark):
    versions = [
        {"patient_id": "p", "city": "Old", "_ingested_at": "2025-01-01"},
        {"patient_id": "p", "city": "Undated"},
        {"patient_id": "p", "birth_date": "2000-12-31", "_ingested_at": "2025-01-02"},
    ]
    (patient,) = build_models(spark, raw_patients=versions).stage_patients.collect()
    assert (patient.city, patient.age_years) == (None, 25)


def test_chronic_flag_requires_exact_code_unless_subcodes_are_enabled(spark):
    rows = [
        diagnosis("p", "E11"),
        diagnosis("p", "E11.65"),
        diagnosis("p", "44", system="snomed"),
    ]

    def get_chronic_flags(settings):
        staged = build_models(spark, settings, raw_conditions=rows).stage_conditions
        assert staged.count() == 3
        return column(staged, "condition_code", "is_chronic_condition")

    assert get_chronic_flags(RUN_SETTINGS) == {"E11": True, "E11.65": False, "44": None}
    assert get_chronic_flags(replace(RUN_SETTINGS, chronic_subcodes=True)) == {
        "E11": True,
        "E11.65": True,
        "44": None,
    }


def test_condition_deduplication_keeps_most_specific_code(spark):
    duplicates = [
        diagnosis("p", "E11", "2020-03-01"),
        diagnosis("p", "E11.65", "2020-03-20"),
        diagnosis("p", "E11.21", "2020-03-25"),
        diagnosis("p", "E11"),
        diagnosis("p", "E11.9"),
    ]
    models = build_models(
        spark, replace(RUN_SETTINGS, count_deduplicated=True), raw_conditions=duplicates
    )
    source_counts = column(models.dedup_conditions, "icd10_code", "source_hie_count")
    assert source_counts == {"E11.65": 3, "E11.9": 2}
    assert models.patient_spine.first().n_conditions_total == 2


def test_gap_flag_and_risk_tier_boundaries(spark):
    days_ago = [-1, 179, 180, 364, 365, 729, 730]
    observations = [
        make_hba1c_observation(str(days), RUN_SETTINGS.as_of - timedelta(days))
        for days in days_ago
    ]
    observations.append(
        make_hba1c_observation("never", RUN_SETTINGS.as_of, status="preliminary")
    )
    gaps = build_models(
        spark,
        raw_conditions=[
            diagnosis(observation["patient_id"]) for observation in observations
        ],
        raw_observations=observations,
    ).care_gaps
    assert {
        g.days_since_gap_obs: (g.gap_flag, g.risk_tier) for g in gaps.collect()
    } == {
        -1: (False, "low"),
        179: (False, "low"),
        180: (False, "medium"),
        364: (False, "medium"),
        365: (True, "high"),
        729: (True, "high"),
        730: (True, "critical"),
        9999: (True, "critical"),
    }


def test_gap_days_rejects_unknown_gap_type(spark):
    with pytest.raises(ValueError, match="diabetis"):
        build_models(spark, replace(RUN_SETTINGS, gap_days={"diabetis": 90})).get(
            "care_gaps"
        )


def test_readmission_window_ends_at_exactly_30_days_inclusive(spark):
    cases = {
        "exact": ("2025-01-02T10:00:00", "2025-02-01T10:00:00"),
        "late": ("2025-01-02T10:00:00", "2025-02-01T10:00:01"),
        "overlap": ("2025-03-01", "2025-02-01"),
        "open": (None, "2025-01-02"),
    }
    rows = [
        make_encounter(p, "IMP", "2025-01-01", discharge)
        for p, (discharge, _) in cases.items()
    ]
    rows += [
        make_encounter(p, "IMP", readmission) for p, (_, readmission) in cases.items()
    ]
    utilization = build_models(spark, raw_encounters=rows).patient_utilization
    counts = column(utilization, "patient_id", "ip_30d_readmissions")
    assert counts == {"exact": 1, "late": 0, "overlap": 1, "open": 0}


def test_long_stay_extends_episode_beyond_nested_stays(spark):
    rows = [
        make_encounter("p", "IMP", "2024-01-01", "2024-06-01"),
        make_encounter("p", "IMP", "2024-02-15", "2024-02-16"),
        make_encounter("p", "IMP", "2024-07-01", "2023-01-01"),
        make_encounter("p", "IMP", "2024-07-31T00:00:01"),
    ]
    episodes = stays.build_inpatient_episodes(
        build_models(spark, raw_encounters=rows * 2).stage_encounters
    )
    assert column(episodes, "episode_number", "n_stays") == {1: 3, 2: 1}


def test_zero_threshold_marks_seen_patients_as_super_utilizers_unless_visit_required(
    spark,
):
    def get_tiers(settings):
        mart = build_models(
            spark,
            settings,
            raw_patients=[{"patient_id": "seen"}, {"patient_id": "absent"}],
            raw_encounters=[make_encounter("seen", "AMB", "2025-01-01")],
        ).utilization_mart
        return {
            r.patient_id: (r.utilization_tier, r.ed_visits_zscore)
            for r in mart.collect()
        }

    assert get_tiers(RUN_SETTINGS) == {
        "seen": ("super_utilizer", 0),
        "absent": ("no_ed_visits", 0),
    }
    assert get_tiers(replace(RUN_SETTINGS, tiers_need_a_visit=True))["seen"] == (
        "no_ed_visits",
        0,
    )


def test_gap_closure_window_includes_day_30_and_excludes_snapshot_date(spark):
    observation_dates = {
        "same_day": "2025-03-01",
        "day_30": "2025-03-31T23:00:00",
        "day_31": "2025-04-01",
    }
    models = build_models(
        spark,
        raw_conditions=[
            *map(diagnosis, observation_dates),
            diagnosis("later_onset", onset="2025-03-02"),
        ],
        raw_observations=[
            make_hba1c_observation(patient, day)
            for patient, day in observation_dates.items()
        ],
    )
    labels = history.build_closure_labels(models.gap_timeline([date(2025, 3, 1)]))
    assert column(labels, "patient_id", "gap_closed_30d") == {"day_30": 1, "day_31": 0}


def test_identity_clustering_handles_long_chains_and_skewed_match_keys(spark):
    def make_patient(patient, family_name):
        common_fields = {"given_name": "Ann", "birth_date": "1960", "postal_code": "1"}
        return {"patient_id": patient, "family_name": family_name, **common_fields}

    chain = [f"c{i * 37 % 101:03}" for i in range(101)]
    rows = [
        make_patient(p, f"Link{i + offset}")
        for i, p in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [make_patient(f"s{i:03}", " ÖZ" if i % 2 else "öz") for i in range(300)]
    rows += [
        make_patient("blank1", " "),
        make_patient("blank2", " "),
        make_patient(None, "Link0"),
    ]
    clusters = build_identity_clusters(make_df(spark, "raw_patients", rows))
    actual = clusters.groupBy("master_patient_id", "cluster_size").count().collect()
    expected_sizes = {"blank1": 1, "blank2": 1, "c000": 101, "s000": 300}
    assert sorted(actual) == [
        (master_id, size, size) for master_id, size in expected_sizes.items()
    ]


def test_observations_are_categorized_by_raw_code_then_unit(spark):
    cases = {
        ("17856-6", "mg/dL"): "hba1c",
        ("8462-4", None): "blood_pressure",
        ("89204-2", None): "depression_screening",
        ("718-7", "g/dL"): "sdoh_screening",
        (" 4548-4", "mmol/L"): "lab_result",
        (None, "bpm"): "vital_sign",
        ("1718-7", "KG"): "other",
    }
    rows = [
        {
            **make_hba1c_observation(category, "2025"),
            "loinc_code": code,
            "value_unit": unit,
        }
        for (code, unit), category in cases.items()
    ]
    staged = build_models(spark, raw_observations=rows).stage_observations
    assert column(staged, "patient_id", "observation_category") == {
        c: c for c in cases.values()
    }


def test_weekend_after_hours_and_trailing_year_boundaries(spark):
    expected = {
        "2024-06-30T23:59:59": (True, True, False),
        "2024-07-01T00:00:00": (False, True, True),
        "2025-06-27T06:59:59": (False, True, True),
        "2025-06-27T07:00:00": (False, False, True),
        "2025-06-28T17:59:59": (True, False, True),
        "2026-01-02T18:00:00": (False, True, True),
    }
    rows = [make_encounter(start, "AMB", start) for start in expected]
    assert {
        row.patient_id: (row.is_weekend_encounter, row.is_after_hours, row.is_last_12mo)
        for row in build_models(spark, raw_encounters=rows).stage_encounters.collect()
    } == expected


def test_ed_visit_is_preventable_unless_trauma_or_cardiac_arrest(spark):
    class_codes = {
        "Cough": "emer",
        "Head TRAUMA": "EMER",
        "Cardiac Arrest": "EMER",
        "Checkup": "AMB",
    }
    rows = [
        make_encounter("p", code, "2025", type_display=name)
        for name, code in class_codes.items()
    ]
    staged = build_models(
        spark, raw_encounters=[*rows, make_encounter("p", "EMER", "2025")]
    ).stage_encounters
    assert column(staged, "type_display", "is_potentially_preventable_ed") == {
        "Cough": True,
        "Head TRAUMA": False,
        "Cardiac Arrest": False,
        "Checkup": False,
        None: None,
    }


def test_medication_is_assigned_first_matching_class(spark):
    expected = {
        "Lisinopril / METFORMIN": ("antidiabetic", False),
        "Amlodipine 5 mg and atorvastatin": ("antihypertensive", False),
        "simvastatin": ("statin", False),
        "Sertraline with zolpidem": ("antidepressant", True),
        "Warfarin sodium": ("anticoagulant", False),
        "tramadol": ("opioid", False),
        "Diazepam": ("other", True),
        None: ("other", None),
    }
    rows = [make_medication_request("p", name) for name in expected]
    assert {
        row.medication_display: (row.medication_class, row.is_beers_criteria_med)
        for row in build_models(
            spark, raw_medication_requests=rows
        ).stage_medications.collect()
    } == expected


@pytest.fixture(scope="module")
def practice(spark) -> ClinicalModels:
    """Models for four diabetes patients: three last tested 400, 10 and 200 days ago, one never."""
    demographics = {
        "a": ("1950", "10001", "NY"),
        "b": ("1960", "10002", "NY"),
        "c": ("1991", "40001", "NY"),
        "d": (None, "10003", None),
    }
    encounters = [
        *[make_encounter("a", "EMER", "2025-01-01", type_display="Cough")] * 2,
        make_encounter("a", "EMER", "2025-02-01", type_display="Fever"),
        make_encounter("a", "EMER", "2025-03-01", type_display="Trauma"),
        make_encounter("b", "EMER", "2025-01-01", type_display="Trauma"),
        make_encounter("b", "IMP", "2025-01-01T10:59:00", "2025-01-02T11:01:00"),
        make_encounter("b", "IMP", "2025-05-01T00:00:00", "2025-05-01T10:00:00"),
        make_encounter("b", "IMP", "2025-06-20"),
        make_encounter("b", "IMP", "2020-01-01", "2020-02-01"),
        make_encounter("c", "AMB", "2025-01-01"),
    ]
    days_ago = {"a": 400, "c": 10, "d": 200}
    models = build_models(
        spark,
        raw_patients=[
            {
                "patient_id": patient,
                "birth_date": birth_date,
                "postal_code": postal_code,
                "state": state,
            }
            for patient, (birth_date, postal_code, state) in demographics.items()
        ],
        raw_conditions=list(map(diagnosis, demographics)),
        raw_observations=[
            make_hba1c_observation(p, RUN_SETTINGS.as_of - timedelta(days))
            for p, days in days_ago.items()
        ],
        raw_encounters=encounters,
        raw_medication_requests=[
            make_medication_request("a", "metformin"),
            make_medication_request("a", "insulin"),
        ],
    )
    for name in ("care_gaps", "utilization_mart"):
        models.use_stored(name, materialize(models.get(name)))
    return models


def test_length_of_stay_population_stats_and_preventable_ed_rates(practice):
    (inpatient,) = practice.patient_utilization.filter("patient_id = 'b'").collect()
    assert (inpatient.avg_ip_los_hours, inpatient.max_ip_los_hours) == (17.5, 25)
    # The three patients with encounters have 0, 1 and 3 ED visits, and 0, 0 and 3 inpatient stays.
    assert practice.population_stats.first().asDict() == pytest.approx(
        {
            "n_patients": 3,
            "p50_ed": 1,
            "p75_ed": 2,
            "p90_ed": 2.6,
            "p95_ed": 2.8,
            "p50_ip": 0,
            "p90_ip": 2.4,
            "avg_ed": 1.3333333,
            "stddev_ed": 1.5275252,
        }
    )
    assert {
        row.patient_id: (
            row.utilization_tier,
            row.ed_visits_zscore,
            row.preventable_ed_rate,
        )
        for row in practice.utilization_mart.collect()
    } == {
        "a": ("super_utilizer", 1.091, 0.667),
        "b": ("low_utilizer", -0.218, 0.0),
        "c": ("no_ed_visits", -0.873, None),
        "d": ("no_ed_visits", None, None),
    }


def test_population_health_has_four_grouping_levels_and_separates_unknown_state(
    practice,
):
    cohorts = practice.population_health.collect()
    assert len({cohort.cohort_id for cohort in cohorts}) == 8
    metrics = {
        (cohort.state, cohort.urban_rural_classification): cohort[4:]
        for cohort in cohorts
    }
    assert {key: (values[0], values[3]) for key, values in metrics.items()} == {
        ("NY", "urban"): (2, 1.0),
        ("NY", "suburban"): (1, 0.0),
        ("UNKNOWN", "urban"): (1, 0.0),
        ("NY", "ALL"): (3, 0.6667),
        ("UNKNOWN", "ALL"): (1, 0.0),
        ("ALL", "urban"): (3, 0.6667),
        ("ALL", "suburban"): (1, 0.0),
        ("ALL", "ALL"): (4, 0.5),
    }
    assert metrics["ALL", "ALL"] == (
        4,
        2,
        2,
        0.5,
        1,
        1,
        5199.5,
        4,
        1.0,
        3,
        2,
        0.5,
        1,
        1.0,
        0.5,
    )


def test_gap_report_segments_by_area_tier_and_age(practice):
    joined = gap_review.with_ed_utilization(
        practice.care_gaps, practice.utilization_mart
    )
    report = gap_review.build_gap_report(gap_review.build_gap_facts(joined)).collect()
    assert {row.segment: [x for x in row[3:] if x is not None] for row in report} == {
        "urban": [3, 2, 66.7, 5200, 1, 1.33, 2, 0],
        "suburban": [1, 0, 0, 0, 0, 0],
        "super_utilizer": [1, 100, 400],
        "low_utilizer": [1, 100, 9999],
        "no_ed_visits": [2, 0, 105],
        "<35": [1, 0, 1],
        "65–74": [1, 100, 1],
        "75+": [2, 50, 1],
    }


def test_point_in_time_features_exclude_events_after_snapshot(spark):
    models = build_models(
        spark,
        raw_patients=[
            {"patient_id": "p", "birth_date": "1970-12-31", "gender": "Female"}
        ],
        raw_conditions=[diagnosis("p"), diagnosis("p", onset="2024-10-02")],
        raw_observations=[
            make_hba1c_observation("p", "2024-08-01"),
            make_hba1c_observation("p", "2024-10-15"),
        ],
        raw_encounters=[
            make_encounter("p", "EMER", "2023-09-30", type_code="old"),
            make_encounter("p", "EMER", "2023-10-01", type_code="x"),
            make_encounter("p", "IMP", "2024-09-21", type_code="y"),
            make_encounter("p", "EMER", "2024-10-02", type_code="later"),
        ],
        raw_medication_requests=[
            make_medication_request("p", "a", "2024-10-01"),
            make_medication_request("p", "b", "2024-10-02"),
        ],
    )
    snapshot_date = date(2024, 10, 1)
    (features,) = models.point_in_time_features([snapshot_date]).collect()
    assert features == (
        snapshot_date,
        "p",
        "diabetes",
        54,
        1,
        1,
        1,
        10,
        61,
        1,
        2,
        "female",
        "rural",
        1,
    )
