"""Dashboard metrics per cohort, with subtotals.

Grouping sets duplicate each input row once per set, so patients are pre-aggregated to the finest
cohort grain and only that small result is rolled up.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    row_number,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from carelake.functions.ratios import rounded_ratio
from carelake.functions.text import first_label, surrogate_key
from carelake.vocabulary import AGE_BAND_LIMITS, ELDERLY_AGE, LAST_AGE_BAND

AREA = "urban_rural_classification"
TOTAL_LABEL = "ALL"
UNKNOWN_STATE = "UNKNOWN"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def age_band() -> Column:
    rules = {
        band: col("age_years") <= max_age for band, max_age in AGE_BAND_LIMITS.items()
    }
    return first_label(rules, LAST_AGE_BAND)


def _with_subtotals(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], metrics: Mapping[str, Column]
) -> DataFrame:
    """Aggregate additive ``metrics`` over ``grouping_sets``, labelling rolled-up dimensions ALL.

    The first grouping set must be the finest grain.
    """
    dimensions = grouping_sets[0]
    # A missing state must not be mistaken for the total over all states.
    state = coalesce(nullif("state", lit(TOTAL_LABEL)), lit(UNKNOWN_STATE))
    return (
        df.withColumn("state", state)
        .groupBy(*dimensions)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .groupingSets(grouping_sets, *dimensions)
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .fillna(TOTAL_LABEL, list(dimensions))
    )


def population_health(gaps: DataFrame, utilization: DataFrame) -> DataFrame:
    """Build the population health mart: gaps, utilization, complexity per cohort and condition."""
    utilization_metrics = utilization.select(
        "patient_id",
        "ed_visits_12mo",
        "ip_admissions_12mo",
        "preventable_ed_visits_12mo",
        "is_ed_high_utilizer",
    )
    cohort_keys = ["state", "condition_type", AREA]
    totals = _with_subtotals(
        gaps.join(utilization_metrics, "patient_id", "left"),
        [
            cohort_keys,
            ["state", "condition_type"],
            ["condition_type", AREA],
            ["condition_type"],
        ],
        {
            "patient_count": count("*"),
            "patient_count_65_plus": count_if(col("age_years") >= ELDERLY_AGE),
            "patients_with_open_gap": count_if("gap_flag"),
            "critical_gap_count": count_if(col("risk_tier") == "critical"),
            "high_gap_count": count_if(col("risk_tier") == "high"),
            "open_days": F.sum(when(col("gap_flag"), col("days_since_gap_obs"))),
            "total_ed_visits": F.sum("ed_visits_12mo"),
            "total_ip_admissions": F.sum("ip_admissions_12mo"),
            "total_preventable_ed": F.sum("preventable_ed_visits_12mo"),
            "high_utilizer_count": count_if("is_ed_high_utilizer"),
            "chronic_conditions": F.sum("n_chronic_conditions"),
            "active_medications": F.sum("n_active_medications"),
        },
    )
    n_patients = col("patient_count")
    n_open_gaps = col("patients_with_open_gap")
    n_ed_visits = col("total_ed_visits")
    return totals.select(
        surrogate_key(*cohort_keys).alias("cohort_id"),
        *cohort_keys,
        n_patients,
        "patient_count_65_plus",
        n_open_gaps,
        rounded_ratio(n_open_gaps, n_patients, 4).alias("gap_rate"),
        "critical_gap_count",
        "high_gap_count",
        try_divide("open_days", n_open_gaps).alias("avg_days_since_obs_gap_patients"),
        n_ed_visits,
        (n_ed_visits / n_patients).alias("avg_ed_visits_per_patient"),
        "total_ip_admissions",
        "total_preventable_ed",
        rounded_ratio(col("total_preventable_ed"), n_ed_visits, 4).alias(
            "preventable_ed_rate"
        ),
        "high_utilizer_count",
        (col("chronic_conditions") / n_patients).alias("avg_chronic_conditions"),
        (col("active_medications") / n_patients).alias("avg_active_medications"),
    )


def utilization_by_cohort(utilization: DataFrame) -> DataFrame:
    """Compute ED, inpatient and readmission metrics per state and area, per state and overall."""
    totals = _with_subtotals(
        utilization,
        [["state", AREA], ["state"], []],
        {
            "n_patients": count("*"),
            "ed_visits": F.sum("ed_visits_12mo"),
            "ip_admissions": F.sum("ip_admissions_12mo"),
            "readmissions": F.sum("ip_30d_readmissions"),
            "n_super_utilizers": count_if("is_ed_super_utilizer"),
        },
    )
    return totals.withColumns(
        {
            "ed_per_1000": try_divide(col("ed_visits") * 1000, "n_patients"),
            "readmission_rate": try_divide("readmissions", "ip_admissions"),
        }
    )


def build_gap_cube(gaps: DataFrame) -> DataFrame:
    """Compute gap rates for every combination of the dashboard's five filters.

    Patient counts are exact without a distinct aggregation. A patient has at most one row per gap
    type, and condition is the only dimension that differs between those rows. When conditions are
    rolled up, one representative row is counted per patient, preferring an open gap.
    """
    dimensions = ["condition_type", "state", AREA, "gender", "age_band"]
    window = Window.partitionBy("patient_id").orderBy(
        desc("gap_flag"), "condition_type"
    )
    base_counts = (
        gaps.withColumns(
            {"age_band": age_band(), "speaks": row_number().over(window) == 1}
        )
        .groupBy(*dimensions)
        .agg(
            count("*").alias("gaps"),
            count_if("gap_flag").alias("open_gaps"),
            count_if("speaks").alias("patients"),
            count_if(col("speaks") & col("gap_flag")).alias("open_patients"),
        )
    )

    def count_distinct_patients(rollup_col: str, per_condition_col: str) -> Column:
        is_rolled_up = grouping("condition_type") == 1
        return when(is_rolled_up, F.sum(rollup_col)).otherwise(F.sum(per_condition_col))

    metrics = {
        "n_gap_rows": F.sum("gaps"),
        "n_open_gaps": F.sum("open_gaps"),
        "n_patients": count_distinct_patients("patients", "gaps"),
        "n_patients_with_gap": count_distinct_patients("open_patients", "open_gaps"),
        "gap_rate": F.sum("open_gaps") / F.sum("gaps"),
    }
    return (
        base_counts.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("slice_mask"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("slice_mask", *dimensions, *metrics)
    )


def estimate_active_patients(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Estimate distinct patients per month, visit class and state, with all subtotals.

    Visits are pre-aggregated per patient before the join to reduce skew from patients with many
    encounters. Subtotals are unions of the finest-grain HyperLogLog sketches.
    """
    dimensions = ["visit_month", "class_code", "state"]
    month = trunc("encounter_date", "month").alias("visit_month")
    return (
        encounters.groupBy("patient_id", month, "class_code")
        .agg(count("*").alias("n_rows"))
        .join(patients.select("patient_id", "state"), "patient_id")
        .groupBy(*dimensions)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_agg(xxhash64("patient_id"), _SKETCH_BITS).alias("sketch"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("slice_mask"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_patients"),
        )
        .select("slice_mask", *dimensions, "n_rows", "approx_patients")
    )
