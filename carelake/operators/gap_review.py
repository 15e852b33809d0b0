"""Care management reports on the gap mart: gap rates by segment and the outreach worklist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, desc_nulls_last, lit, when

from carelake.functions.ratios import rounded_ratio
from carelake.operators.cohorts import AREA, age_band
from carelake.operators.gaps import GAP_KEY
from carelake.operators.ordered import with_row_number
from carelake.session import materialize
from carelake.vocabulary import LOWEST_RISK_TIER, RISK_TIER_DAYS


def with_ed_utilization(gaps: DataFrame, utilization: DataFrame) -> DataFrame:
    """Add each patient's ED visit count and utilization tier from the utilization mart."""
    ed_utilization = utilization.select(
        "patient_id", "ed_visits_12mo", "utilization_tier"
    )
    return gaps.join(ed_utilization, "patient_id", "left")


def build_gap_facts(gaps: DataFrame) -> DataFrame:
    """Add the age band and additive measures used by the three summaries below.

    The summaries only sum these measures, so they also accept pre-aggregated rows.
    """
    return gaps.withColumns(
        {
            "age_band": age_band(),
            "gaps": lit(1),
            "days": col("days_since_gap_obs"),
            "ed_visits": col("n_ed_visits_12mo"),
            "comorbidities": col("n_chronic_conditions"),
        }
    )


def _gap_count(predicate: Column) -> Column:
    return F.sum(when(predicate, col("gaps")).otherwise(0))


def _mean(measure: str, digits: int, predicate: Column | None = None) -> Column:
    predicate = lit(True) if predicate is None else predicate
    return rounded_ratio(
        F.sum(when(predicate, col(measure))), _gap_count(predicate), digits
    )


def _gap_rate_pct() -> Column:
    open_gap_count = _gap_count(col("gap_flag"))
    return rounded_ratio(open_gap_count * 100, F.sum("gaps"), 1).alias("gap_rate_pct")


def gap_by_cohort(facts: DataFrame) -> DataFrame:
    """Compute gap rate and mean ED visits, with and without a gap, per condition and area."""
    is_open = col("gap_flag")
    return facts.groupBy("condition_type", AREA).agg(
        F.sum("gaps").alias("total_patients"),
        _gap_count(is_open).alias("patients_with_gap"),
        _gap_rate_pct(),
        _mean("days", 0, is_open).alias("avg_days_overdue"),
        _gap_count(col("risk_tier") == "critical").alias("critical_gaps"),
        _mean("ed_visits", 2).alias("avg_ed_visits"),
        _mean("ed_visits", 2, is_open).alias("avg_ed_visits_gap_patients"),
        _mean("ed_visits", 2, ~is_open).alias("avg_ed_visits_no_gap"),
    )


def gap_by_utilization_tier(facts: DataFrame) -> DataFrame:
    """Compute gap rate and mean days since the last observation per condition and tier.

    ``facts`` must include ``utilization_tier``, added by ``with_ed_utilization``.
    """
    return facts.groupBy("condition_type", "utilization_tier").agg(
        F.sum("gaps").alias("patient_count"),
        _gap_rate_pct(),
        _mean("days", 0).alias("avg_days_since_obs"),
    )


def gap_by_age_band(facts: DataFrame) -> DataFrame:
    """Compute gap rate and mean comorbidity count per condition and age band."""
    return facts.groupBy("condition_type", "age_band").agg(
        F.sum("gaps").alias("patient_count"),
        _gap_rate_pct(),
        _mean("comorbidities", 1).alias("avg_comorbidities"),
    )


def build_gap_report(facts: DataFrame) -> DataFrame:
    """Union the three summaries into one report, scanning ``facts`` once.

    ``facts`` must include ``utilization_tier``, added by ``with_ed_utilization``.
    """
    dimensions = (
        "condition_type",
        AREA,
        "utilization_tier",
        "age_band",
        "gap_flag",
        "risk_tier",
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("gaps", "days", "ed_visits", "comorbidities")
    ]
    aggregated = materialize(facts.groupBy(*dimensions).agg(*sums))

    def build_section(
        analysis_type: str, summary: DataFrame, segment_col: str
    ) -> DataFrame:
        column_renames = {segment_col: "segment", "total_patients": "patient_count"}
        return summary.withColumnsRenamed(column_renames).select(
            lit(analysis_type).alias("analysis_type"), "*"
        )

    by_cohort = build_section("by_cohort", gap_by_cohort(aggregated), AREA)
    by_tier = build_section(
        "by_utilization_tier", gap_by_utilization_tier(aggregated), "utilization_tier"
    )
    by_age = build_section("by_age_band", gap_by_age_band(aggregated), "age_band")
    return by_cohort.unionByName(by_tier, allowMissingColumns=True).unionByName(
        by_age, allowMissingColumns=True
    )


def build_outreach_worklist(
    gaps: DataFrame, utilization: DataFrame, scores: DataFrame
) -> DataFrame:
    """Rank open gaps within each state by risk tier, risk score and ED visit count."""
    worklist = (
        with_ed_utilization(gaps.filter("gap_flag"), utilization)
        .join(scores, GAP_KEY, "left")
        .select(
            *GAP_KEY,
            "state",
            "risk_tier",
            "days_since_gap_obs",
            "ed_visits_12mo",
            "utilization_tier",
            "gap_risk_score",
            "high_risk_flag",
        )
    )
    tier_rank = array_position(
        lit([*RISK_TIER_DAYS, LOWEST_RISK_TIER]), col("risk_tier")
    )
    order_by = [
        tier_rank,
        desc_nulls_last("gap_risk_score"),
        desc("ed_visits_12mo"),
        *GAP_KEY,
    ]
    return with_row_number(worklist, ["state"], order_by, "queue_position")
