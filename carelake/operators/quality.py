"""Declarative data quality checks for the models, with row-level failure reporting."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, struct, when

from carelake import vocabulary
from carelake.operators.keyed import union_all, find_unmatched_values
from carelake.operators.skew import SkewAwareLookup
from carelake.operators.utilization import UTILIZATION_TIERS
from carelake.sources.tables import TableReader, create_literal_df

CHECK_KEY = ("model", "column_name", "check_name")

# The id column used to trace a failure back to its row in each model.
_RECORD_IDS = {
    "stage_patients": "patient_id",
    "stage_conditions": "condition_id",
    "stage_observations": "observation_id",
    "stage_encounters": "encounter_id",
    "stage_medications": "medication_request_id",
    "dedup_conditions": "dedup_key",
    "patient_spine": "patient_id",
    "care_gaps": "care_gap_id",
    "utilization_mart": "patient_id",
    "population_health": "cohort_id",
}


@dataclass(frozen=True)
class Check:
    """A data quality check on a model column. Create one with the factory functions below."""

    model: str
    column: str
    name: str


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check whose ``fails`` predicate is true for invalid rows."""

    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Non-null values must be unique."""


@dataclass(frozen=True)
class ForeignKeyCheck(Check):
    """Each non-null value must exist in the same column of the ``parent`` model."""

    parent: str


def not_null(model: str, column: str) -> Check:
    return RowCheck(model, column, "not_null", lambda value: value.isNull())


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    return RowCheck(
        model, column, "accepted_values", lambda value: ~value.isin(*values)
    )


def between(model: str, column: str, low: float, high: float) -> Check:
    return RowCheck(model, column, "between", lambda value: ~value.between(low, high))


def finished_has_start(model: str, column: str) -> Check:
    def is_finished_without_start(start: Column) -> Column:
        return (col("status") == "finished") & start.isNull()

    return RowCheck(model, column, "finished_has_start", is_finished_without_start)


def unique(model: str, column: str) -> Check:
    return UniqueCheck(model, column, "unique")


def relationships(model: str, column: str, parent: str) -> Check:
    return ForeignKeyCheck(model, column, "relationships", parent)


_AREAS = (*vocabulary.AREA_DIGITS, vocabulary.DEFAULT_AREA)
_CATEGORIES = (*vocabulary.CONDITION_CATEGORY_PREFIXES, vocabulary.OTHER)
_CONDITION_TYPES = tuple(gap.name for gap in vocabulary.GAP_TYPES)
_RISK_TIERS = (*vocabulary.RISK_TIER_DAYS, vocabulary.LOWEST_RISK_TIER)

STAGING_CHECKS = (
    unique("stage_patients", "patient_id"),
    not_null("stage_patients", "patient_id"),
    not_null("stage_patients", "birth_date"),
    accepted_values("stage_patients", "gender", vocabulary.GENDERS),
    accepted_values("stage_patients", "urban_rural_classification", _AREAS),
    not_null("stage_conditions", "condition_id"),
    not_null("stage_conditions", "patient_id"),
    relationships("stage_conditions", "patient_id", "stage_patients"),
    not_null("stage_conditions", "clinical_status"),
    accepted_values(
        "stage_conditions", "clinical_status", vocabulary.CLINICAL_STATUSES
    ),
    accepted_values("stage_conditions", "condition_category", _CATEGORIES),
    not_null("stage_observations", "observation_id"),
    not_null("stage_observations", "patient_id"),
    accepted_values("stage_observations", "status", vocabulary.OBSERVATION_STATUSES),
    finished_has_start("stage_encounters", "period_start"),
)

MART_CHECKS = (
    unique("care_gaps", "care_gap_id"),
    not_null("care_gaps", "care_gap_id"),
    not_null("care_gaps", "patient_id"),
    relationships("care_gaps", "patient_id", "stage_patients"),
    not_null("care_gaps", "condition_type"),
    accepted_values("care_gaps", "condition_type", _CONDITION_TYPES),
    not_null("care_gaps", "gap_flag"),
    accepted_values("care_gaps", "risk_tier", _RISK_TIERS),
    not_null("care_gaps", "days_since_gap_obs"),
    between("care_gaps", "days_since_gap_obs", 0, 10_000),
    unique("utilization_mart", "patient_id"),
    not_null("utilization_mart", "patient_id"),
    accepted_values("utilization_mart", "utilization_tier", UTILIZATION_TIERS),
    unique("population_health", "cohort_id"),
    not_null("population_health", "cohort_id"),
    between("population_health", "gap_rate", 0, 1),
    not_null("population_health", "patient_count"),
    between("population_health", "patient_count", 0, 100_000_000),
    unique("patient_spine", "patient_id"),
)


def build_resource_checks(model: str) -> tuple[Check, ...]:
    """Build the checks for the staging model of an additional resource type."""
    return (
        not_null(model, "resource_id"),
        unique(model, "resource_id"),
        relationships(model, "patient_id", "stage_patients"),
    )


def _build_failure_record(check: Check, df: DataFrame) -> Column:
    """Build a failure struct, using null for any column missing from ``df``."""

    def string_or_null(column: str) -> Column:
        return (col(column) if column in df.columns else lit(None)).cast("string")

    return struct(
        lit(check.model).alias("model"),
        lit(check.column).alias("column_name"),
        lit(check.name).alias("check_name"),
        string_or_null(_RECORD_IDS.get(check.model, "resource_id")).alias("record_id"),
        string_or_null("patient_id").alias("patient_id"),
        string_or_null(check.column).alias("failing_value"),
    )


def _find_uniqueness_failures(df: DataFrame, check: Check) -> DataFrame:
    duplicates_df = (
        df.dropna(subset=check.column).groupBy(check.column).count().filter("count > 1")
    )
    return duplicates_df.select(
        _build_failure_record(check, duplicates_df).alias("failure")
    )


def _mark_orphans(
    df: DataFrame, parent_df: DataFrame, column: str, flag_column: str
) -> DataFrame:
    """Flag rows with no matching parent. Only distinct values are joined to the parent table."""
    unmatched_df = find_unmatched_values(df, parent_df, column).withColumn(
        flag_column, lit(True)
    )
    return SkewAwareLookup(unmatched_df, [column]).join(df, "left")


def _find_row_failures(
    df: DataFrame, checks: Sequence[Check], read_model: TableReader
) -> DataFrame:
    """Find one model's row-level and foreign key failures, sharing a single scan across checks."""
    failure_exprs = []
    for index, check in enumerate(checks):
        if isinstance(check, ForeignKeyCheck):
            df = _mark_orphans(
                df, read_model(check.parent), check.column, f"_orphan{index}"
            )
            is_failure = col(f"_orphan{index}")
        else:
            is_failure = check.fails(col(check.column))
        failure_exprs.append(when(is_failure, _build_failure_record(check, df)))
    return df.select(explode(array(*failure_exprs)).alias("failure")).filter(
        "failure IS NOT NULL"
    )


def find_failing_rows(read_model: TableReader, checks: Sequence[Check]) -> DataFrame:
    """Return one record per check and failing row, or per duplicated value for unique checks."""
    failure_dfs = []
    checks_by_model = defaultdict(list)
    for check in checks:
        if isinstance(check, UniqueCheck):
            failure_dfs.append(
                _find_uniqueness_failures(read_model(check.model), check)
            )
        else:
            checks_by_model[check.model].append(check)
    for model, model_checks in checks_by_model.items():
        failure_dfs.append(
            _find_row_failures(read_model(model), model_checks, read_model)
        )
    return union_all(failure_dfs).select("failure.*")


def summarize_check_results(failures: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with ``n_failed`` and ``passed``."""
    checks_df = create_literal_df(
        failures.sparkSession,
        [
            dict(zip(CHECK_KEY, (check.model, check.column, check.name)))
            for check in checks
        ],
        "model string, column_name string, check_name string, failed boolean",
    )
    return (
        checks_df.unionByName(failures.select(*CHECK_KEY, lit(True).alias("failed")))
        .groupBy(*CHECK_KEY)
        .agg(count("failed").alias("n_failed"))
        .withColumn("passed", col("n_failed") == 0)
    )
