"""Emergency department (ED) and inpatient utilization per patient, relative to the population."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from carelake.functions.ratios import rounded_ratio
from carelake.functions.text import first_label
from carelake.operators.keyed import aggregate_by_key
from carelake.operators.spine import attach_summary
from carelake.operators.stays import count_readmissions, filter_recent_stays
from carelake.session import materialize
from carelake.settings import RunSettings
from carelake.vocabulary import AMBULATORY, EMERGENCY, INPATIENT, TELEHEALTH

# Maps each tier to the population percentile that a patient's ED visit count must reach.
PERCENTILE_TIERS = {
    "super_utilizer": "p95_ed",
    "high_utilizer": "p90_ed",
    "moderate_utilizer": "p75_ed",
}
LOW_TIER = "low_utilizer"
NO_VISITS_TIER = "no_ed_visits"
UTILIZATION_TIERS = (*PERCENTILE_TIERS, LOW_TIER, NO_VISITS_TIER)

OUTLIER_ZSCORE = 2.5

_PATIENT_CONTEXT = (
    "patient_id",
    "age_years",
    "gender",
    "state",
    "urban_rural_classification",
    "n_chronic_conditions",
    "has_diabetes_t2",
    "has_hypertension",
    "n_active_medications",
)
_MART_COUNTS = (
    "total_encounters_12mo",
    "ed_visits_12mo",
    "ip_admissions_12mo",
    "ambulatory_visits_12mo",
    "telehealth_visits_12mo",
    "preventable_ed_visits_12mo",
    "after_hours_visits_12mo",
)


def visit_counts(encounters: DataFrame) -> DataFrame:
    """Aggregate visit counts, length of stay and latest dates per patient in the lookback window."""
    class_code = col("class_code")
    encounter_date = col("encounter_date")
    is_ed = class_code == EMERGENCY
    is_inpatient = class_code == INPATIENT
    is_ambulatory = class_code == AMBULATORY
    inpatient_hours = when(is_inpatient, col("encounter_length_hours"))
    stay_hours = col("stay_hours")
    summary = aggregate_by_key(
        encounters.filter("is_last_12mo").withColumn("stay_hours", inpatient_hours),
        ["patient_id"],
        "encounter_id",
        distinct={
            "total_encounters_12mo": lit(True),
            "ed_visits_12mo": is_ed,
            "ip_admissions_12mo": is_inpatient,
            "ambulatory_visits_12mo": is_ambulatory,
            "telehealth_visits_12mo": class_code == TELEHEALTH,
            "preventable_ed_visits_12mo": col("is_potentially_preventable_ed"),
            "after_hours_visits_12mo": is_ambulatory & col("is_after_hours"),
            "weekend_visits_12mo": is_ambulatory & col("is_weekend_encounter"),
        },
        maxima={
            "max_ip_los_hours": stay_hours,
            "last_ed_date": when(is_ed, encounter_date),
            "last_ip_date": when(is_inpatient, encounter_date),
            "last_encounter_date_12mo": encounter_date,
        },
        sums={
            "total_hours": stay_hours,
            "timed_stays": stay_hours.isNotNull().cast("int"),
        },
    )
    mean_hours = try_divide("total_hours", "timed_stays")
    return summary.withColumn("avg_ip_los_hours", mean_hours).drop(
        "total_hours", "timed_stays"
    )


def patient_utilization(visits: DataFrame, encounters: DataFrame) -> DataFrame:
    """Join each patient's ``visit_counts`` with their 30-day readmission count."""
    readmissions = count_readmissions(filter_recent_stays(encounters))
    return attach_summary(visits, readmissions).select(
        "patient_id",
        *_MART_COUNTS,
        "weekend_visits_12mo",
        "avg_ip_los_hours",
        "max_ip_los_hours",
        "ip_30d_readmissions",
        "last_ed_date",
        "last_ip_date",
        "last_encounter_date_12mo",
    )


def population_stats(visits: DataFrame) -> DataFrame:
    """Return one row of exact percentiles, mean and standard deviation for recently seen patients.

    ``percentile`` keeps one counter per distinct value. Visit counts that sum to n have at most
    sqrt(2n) distinct values, so exact percentiles are cheap at any scale.
    """

    def build_percentile_columns(
        column: str, suffix: str, ranks: tuple[int, ...]
    ) -> list[Column]:
        values = F.percentile(column, [rank / 100 for rank in ranks])
        return [
            values[index].alias(f"p{rank}_{suffix}") for index, rank in enumerate(ranks)
        ]

    return visits.agg(
        count("*").alias("n_patients"),
        *build_percentile_columns("ed_visits_12mo", "ed", (50, 75, 90, 95)),
        *build_percentile_columns("ip_admissions_12mo", "ip", (50, 90)),
        avg("ed_visits_12mo").alias("avg_ed"),
        stddev_samp("ed_visits_12mo").alias("stddev_ed"),
    )


def utilization_mart(
    spine: DataFrame, utilization: DataFrame, stats: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build the per-patient utilization mart, with flags and tiers from single-row ``stats``."""
    population = col("population")
    ed_visits = col("ed_visits_12mo")
    admissions = col("ip_admissions_12mo")

    def meets_threshold(visit_count: Column, percentile: str) -> Column:
        is_at_or_above = visit_count >= population[percentile]
        return (
            is_at_or_above & (visit_count > 0)
            if settings.tiers_need_a_visit
            else is_at_or_above
        )

    tier_conditions = {
        tier: meets_threshold(ed_visits, percentile)
        for tier, percentile in PERCENTILE_TIERS.items()
    }
    stddev = population["stddev_ed"]
    zscore = when(stddev > 0, F.round((ed_visits - population["avg_ed"]) / stddev, 3))
    return (
        spine.select(*_PATIENT_CONTEXT)
        .join(utilization, "patient_id", "left")
        .withColumn("population", stats.select(struct("*")).scalar())
        .select(
            *_PATIENT_CONTEXT,
            *[
                zeroifnull(name).alias(name)
                for name in (*_MART_COUNTS, "ip_30d_readmissions")
            ],
            "avg_ip_los_hours",
            "last_ed_date",
            "last_ip_date",
            meets_threshold(ed_visits, "p90_ed").alias("is_ed_high_utilizer"),
            meets_threshold(ed_visits, "p95_ed").alias("is_ed_super_utilizer"),
            meets_threshold(admissions, "p90_ip").alias("is_ip_high_utilizer"),
            zscore.otherwise(0.0).alias("ed_visits_zscore"),
            first_label(
                {**tier_conditions, LOW_TIER: ed_visits > 0}, NO_VISITS_TIER
            ).alias("utilization_tier"),
            rounded_ratio(col("preventable_ed_visits_12mo"), ed_visits, 3).alias(
                "preventable_ed_rate"
            ),
        )
    )


def find_ed_outliers(
    mart: DataFrame, gaps: DataFrame, zscore_threshold: float = OUTLIER_ZSCORE
) -> DataFrame:
    """Rank patients whose ED visit z-score exceeds the threshold and list their open care gaps.

    Ranks are computed over the histogram of visit counts to avoid a global sort of patients. With
    n total visits the histogram has at most sqrt(2n) rows, so it is safe to broadcast.
    """
    outliers = materialize(
        mart.filter(col("ed_visits_zscore") > zscore_threshold).select(
            "patient_id",
            "state",
            "ed_visits_12mo",
            "ed_visits_zscore",
            "preventable_ed_rate",
            "last_ed_date",
        )
    )
    preceding_window = Window.orderBy(desc("ed_visits_12mo")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        outliers.groupBy("ed_visits_12mo")
        .count()
        .select(
            "ed_visits_12mo",
            (zeroifnull(F.sum("count").over(preceding_window)) + 1).alias("ed_rank"),
        )
    )
    open_gaps = (
        gaps.filter("gap_flag")
        .groupBy("patient_id")
        .agg(sort_array(collect_set("condition_type")).alias("open_gaps"))
    )
    return (
        outliers.join(broadcast(ranks), "ed_visits_12mo")
        .join(open_gaps, "patient_id", "left")
        .select(
            *outliers.columns,
            "ed_rank",
            coalesce("open_gaps", array()).alias("open_gaps"),
        )
    )
