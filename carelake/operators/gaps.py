"""Identify care gaps: overdue measurements required by a patient's condition."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    date_add,
    inline,
    lit,
    struct,
    when,
)

from carelake.functions.text import any_of, first_label, surrogate_key
from carelake.functions.times import days_since
from carelake.operators.spine import CATEGORY_FLAGS
from carelake.settings import DEFAULT_GAP_DAYS, RunSettings
from carelake.vocabulary import GAP_TYPES, LOWEST_RISK_TIER, RISK_TIER_DAYS

GAP_KEY = ["patient_id", "condition_type"]

# A gap is confirmed, and eligible for prediction, this many days after the last measurement.
CONFIRMED_GAP_DAYS = 30

_PATIENT_CONTEXT = (
    "age_years",
    "gender",
    "state",
    "urban_rural_classification",
    "n_chronic_conditions",
    "n_ed_visits_12mo",
    "n_ip_visits_12mo",
    "n_active_medications",
    "days_since_last_encounter",
)


def is_confirmed() -> Column:
    return col("days_since_gap_obs") >= CONFIRMED_GAP_DAYS


def filter_qualifying_conditions(conditions: DataFrame) -> DataFrame:
    """Return staged conditions that require a measurement, with their ``condition_type``."""
    rules = {
        gap.name: col("condition_category").isin(*gap.categories) for gap in GAP_TYPES
    }
    categories = [category for gap in GAP_TYPES for category in gap.categories]
    return conditions.filter(col("condition_category").isin(categories)).withColumn(
        "condition_type", first_label(rules)
    )


def filter_qualifying_observations(observations: DataFrame) -> DataFrame:
    """Return staged final observations that can close a gap, with their ``condition_type``."""
    rules = {gap.name: col("loinc_code").isin(*gap.loinc_codes) for gap in GAP_TYPES}
    codes = [code for gap in GAP_TYPES for code in gap.loinc_codes]
    return observations.filter(
        (col("status") == "final") & col("loinc_code").isin(codes)
    ).withColumn("condition_type", first_label(rules))


def gap_days(settings: RunSettings) -> Column:
    """Return the overdue threshold, in days, for the row's ``condition_type``."""
    unknown_types = set(settings.gap_days) - {gap.name for gap in GAP_TYPES}
    if unknown_types:
        raise ValueError(
            f"Day limits were given for unknown gap types: {sorted(unknown_types)}"
        )
    overrides = [
        when(col("condition_type") == name, days)
        for name, days in settings.gap_days.items()
    ]
    return coalesce(*overrides, lit(DEFAULT_GAP_DAYS))


def gap_status_columns(
    last_measured: Column, as_of: Column | date, settings: RunSettings
) -> list[Column]:
    """Return the ``days_since_gap_obs``, ``gap_flag`` and ``risk_tier`` columns.

    Risk tiers are independent of the configured overdue thresholds.
    """
    days_elapsed = days_since(last_measured, as_of)
    tier_rules = {
        tier: days_elapsed >= min_days for tier, min_days in RISK_TIER_DAYS.items()
    }
    return [
        days_elapsed.alias("days_since_gap_obs"),
        (days_elapsed >= gap_days(settings)).alias("gap_flag"),
        first_label(tier_rules, LOWEST_RISK_TIER).alias("risk_tier"),
    ]


def get_latest_measurements(observations: DataFrame) -> DataFrame:
    """Return each patient's latest qualifying observation times as ``last_<gap type>`` columns."""
    measured_at = col("effective_datetime")
    latest_cols = [
        F.max(when(col("condition_type") == gap.name, measured_at)).alias(
            f"last_{gap.name}"
        )
        for gap in GAP_TYPES
    ]
    return (
        filter_qualifying_observations(observations)
        .groupBy("patient_id")
        .agg(*latest_cols)
    )


def care_gaps(
    spine: DataFrame, observations: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build the care gap mart: one row per patient and condition that requires a measurement.

    All gap types share one pass over the observations and one join on the patient id. Rows are
    exploded by gap type only after the join.
    """
    candidates = [
        struct(
            lit(gap.name).alias("condition_type"),
            lit(gap.description).alias("gap_description"),
            lit(gap.loinc_codes[0]).alias("gap_loinc_code"),
            any_of(col(CATEGORY_FLAGS[name]) for name in gap.categories).alias(
                "applies"
            ),
        )
        for gap in GAP_TYPES
    ]
    condition_type = col("condition_type")
    last_measured = coalesce(
        *[
            when(condition_type == gap.name, col(f"last_{gap.name}"))
            for gap in GAP_TYPES
        ]
    )
    days_elapsed, is_open, risk_tier = gap_status_columns(
        col("last_relevant_obs_date"), settings.as_of, settings
    )
    return (
        spine.join(get_latest_measurements(observations), "patient_id", "left")
        .select("*", inline(array(*candidates)))
        .filter("applies")
        .withColumn("last_relevant_obs_date", last_measured)
        .select(
            surrogate_key(*GAP_KEY).alias("care_gap_id"),
            *GAP_KEY,
            "gap_description",
            "gap_loinc_code",
            is_open,
            *_PATIENT_CONTEXT,
            "last_relevant_obs_date",
            days_elapsed,
            risk_tier,
        )
    )


def build_gap_schedule(gaps: DataFrame, settings: RunSettings) -> DataFrame:
    """Return each gap's overdue threshold, due date and visit counts for the lookback window."""
    threshold_days = gap_days(settings)
    return gaps.select(
        *GAP_KEY,
        threshold_days.alias("gap_days"),
        "days_since_gap_obs",
        "gap_flag",
        "risk_tier",
        date_add(col("last_relevant_obs_date").cast("date"), threshold_days).alias(
            "due_date"
        ),
        col("n_ed_visits_12mo").alias("n_ed_visits"),
        col("n_ip_visits_12mo").alias("n_ip_visits"),
    )


def detect_gap_changes(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Return each gap's status and how the staged rows marked ``is_new`` changed it.

    The states before and after the new rows come from the same aggregates, so the history is read
    once.
    """
    is_old = ~col("is_new")
    known_patients = patients.groupBy("patient_id").agg(
        bool_or(is_old).alias("was_known")
    )
    eligibility = (
        filter_qualifying_conditions(conditions)
        .groupBy(*GAP_KEY)
        .agg(bool_or(is_old).alias("was_eligible"))
    )
    latest_measurements = (
        filter_qualifying_observations(observations)
        .groupBy(*GAP_KEY)
        .agg(
            F.max("effective_datetime").alias("last_relevant_obs_date"),
            F.max(when(is_old, col("effective_datetime"))).alias("measured_before"),
        )
    )
    existed_before = col("was_known") & col("was_eligible")
    previous_days = col("previous_days")
    change_type = first_label(
        {
            "new": previous_days.isNull(),
            "closed": (previous_days >= gap_days(settings)) & ~col("gap_flag"),
            "remeasured": previous_days != col("days_since_gap_obs"),
        },
        "unchanged",
    )
    return (
        eligibility.join(latest_measurements, GAP_KEY, "left")
        .join(known_patients, "patient_id")
        .select(
            *GAP_KEY,
            "last_relevant_obs_date",
            *gap_status_columns(
                col("last_relevant_obs_date"), settings.as_of, settings
            ),
            when(
                existed_before, days_since(col("measured_before"), settings.as_of)
            ).alias("previous_days"),
        )
        .withColumn("change", change_type)
    )
