"""Queries for the care gap mart, cohort metrics and outreach worklists."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from carelake.models import ClinicalModels
from carelake.operators import cohorts, gap_review
from carelake.operators.bundles import explode_bundles
from carelake.operators.flatten import raw_rows
from carelake.operators.gaps import detect_gap_changes, build_gap_schedule
from carelake.plans.context import DEFAULT_RUN, create_models
from carelake.session import materialize
from carelake.settings import RunSettings
from carelake.sources.schemas import CONDITIONS, OBSERVATIONS, PATIENTS

# Customer overrides: more frequent chronic disease follow-up, less frequent screening and a
# shorter lookback.
CUSTOMER_RUN = replace(
    DEFAULT_RUN,
    gap_days={"diabetes": 180, "hypertension": 90, "depression_screening": 730},
    lookback_months=6,
)


def _build_gap_facts(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> DataFrame:
    return gap_review.build_gap_facts(
        create_models(spark, data_dir, settings).care_gaps
    )


def _build_tiered_gap_facts(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> DataFrame:
    models = create_models(spark, data_dir, settings)
    facts = gap_review.build_gap_facts(models.care_gaps)
    return gap_review.with_ed_utilization(facts, models.utilization_mart)


def care_gaps(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Flag overdue measurements for each patient with a qualifying condition."""
    return create_models(spark, data_dir, settings).care_gaps


def care_gaps_custom_thresholds(
    spark: SparkSession, data_dir: str, settings: RunSettings = CUSTOMER_RUN
) -> DataFrame:
    """Compute gap flags and due dates using customer-specific thresholds and lookback."""
    return build_gap_schedule(
        create_models(spark, data_dir, settings).care_gaps, settings
    )


def population_health(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return gap, utilization and complexity metrics by state, condition and area, with totals."""
    return create_models(spark, data_dir, settings).population_health


def gap_by_cohort(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Summarize gap rates and their association with ED visits by area, highest rate first."""
    summary = gap_review.gap_by_cohort(_build_gap_facts(spark, data_dir, settings))
    return summary.orderBy(desc("gap_rate_pct"))


def gap_by_utilization_tier(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Summarize open gaps by ED utilization tier."""
    return gap_review.gap_by_utilization_tier(
        _build_tiered_gap_facts(spark, data_dir, settings)
    )


def gap_by_age_band(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Summarize open gaps by age band."""
    return gap_review.gap_by_age_band(_build_gap_facts(spark, data_dir, settings))


def care_gap_report(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Report gap rates by area, ED utilization tier and age band in one table."""
    return gap_review.build_gap_report(
        _build_tiered_gap_facts(spark, data_dir, settings)
    )


def dashboard_cohort_slices(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compute gap rates for every combination of dashboard filters."""
    return cohorts.build_gap_cube(create_models(spark, data_dir, settings).care_gaps)


def outreach_worklist(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Rank each state's open gaps by patient outreach priority."""
    models = create_models(spark, data_dir, settings)
    scores = models.read("stored_scores")
    return gap_review.build_outreach_worklist(
        models.care_gaps, models.utilization_mart, scores
    )


def bundles_to_care_gaps(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the gaps that loading the pending bundles would add or close."""
    existing_models = create_models(spark, data_dir, settings)
    tables = (PATIENTS, CONDITIONS, OBSERVATIONS)
    type_filter = col("resource_type").isin([table.resource_type for table in tables])
    resources = materialize(
        explode_bundles(existing_models.read("fhir_bundles")).filter(type_filter)
    )
    input_tables = {
        t.name: raw_rows(resources, t, settings.run_time.isoformat()) for t in tables
    }
    input_tables["chronic_codes"] = existing_models.read("chronic_codes")
    incoming_models = ClinicalModels(input_tables.__getitem__, settings)

    def union_with_incoming(model_name: str) -> DataFrame:
        existing = existing_models.get(model_name).withColumn("is_new", lit(False))
        return existing.unionByName(
            incoming_models.get(model_name).withColumn("is_new", lit(True))
        )

    staged = map(
        union_with_incoming,
        ("stage_patients", "stage_conditions", "stage_observations"),
    )
    return detect_gap_changes(*staged, settings)
