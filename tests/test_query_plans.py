"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from carelake.plans.catalog import QUERIES


@pytest.fixture
def plan_of(spark, tables, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"^Location: .*/(\w+)\.parquet\]", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["flatten_observations", "stage_observations", "stage_conditions"]
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan_operators(plan) and "Python" not in plan


def test_care_gaps_scans_each_table_once_and_prunes_raw_json(plan_of):
    plan = plan_of("care_gaps")
    assert len(scanned_tables(plan)) == len(set(scanned_tables(plan))) == 6
    assert "_raw" not in "".join(re.findall(r"^ReadSchema: .*", plan, re.MULTILINE))
    assert not {"Expand", "Window"} & set(plan_operators(plan))


def test_unused_patient_spine_sources_are_not_scanned(plan_of):
    tables = scanned_tables(plan_of("dashboard_cohort_slices"))
    assert tables == ["raw_conditions", "raw_observations", "raw_patients"]


def test_population_thresholds_are_applied_without_cross_join(plan_of):
    operators = set(plan_operators(plan_of("utilization_mart")))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "Expand"} & operators
