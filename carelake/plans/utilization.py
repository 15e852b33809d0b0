"""Emergency department (ED) and inpatient utilization queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carelake.models import ClinicalModels
from carelake.operators import cohorts, stays
from carelake.operators.keyed import union_all
from carelake.operators.utilization import find_ed_outliers
from carelake.plans.context import DEFAULT_RUN, create_models
from carelake.settings import RunSettings
from carelake.sources.tables import read_table

ENCOUNTER_FEEDS = ("raw_encounters", "clinic_encounters")


def readmissions_30d(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return recent inpatient stays, flagging readmissions within 30 days of a discharge."""
    models = create_models(spark, data_dir, settings)
    return stays.mark_readmissions(stays.filter_recent_stays(models.stage_encounters))


def inpatient_episodes(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Group inpatient stays and their readmissions into episodes of care."""
    return stays.build_inpatient_episodes(
        create_models(spark, data_dir, settings).stage_encounters
    )


def patient_utilization(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return visits, length of stay and readmissions per patient seen in the lookback window."""
    return create_models(spark, data_dir, settings).patient_utilization


def utilization_population_stats(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return population percentiles, mean and dispersion of ED and inpatient utilization."""
    return create_models(spark, data_dir, settings).population_stats


def utilization_mart(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each patient's utilization, with flags and tiers relative to the population."""
    return create_models(spark, data_dir, settings).utilization_mart


def utilization_mart_visit_required(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Build the utilization mart per encounter feed, requiring high utilizers to have a visit."""

    def build_mart(feed: str) -> DataFrame:
        def read_source(name: str) -> DataFrame:
            return read_table(
                spark, data_dir, feed if name == "raw_encounters" else name
            )

        models = ClinicalModels(read_source, replace(settings, tiers_need_a_visit=True))
        return models.utilization_mart.select(lit(feed).alias("encounter_table"), "*")

    return union_all(map(build_mart, ENCOUNTER_FEEDS))


def ed_utilization_outliers(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return patients with outlier ED utilization and the care gaps that may explain it."""
    models = create_models(spark, data_dir, settings)
    return find_ed_outliers(models.utilization_mart, models.care_gaps)


def utilization_by_cohort(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compute ED, inpatient and readmission rates by state and area, with subtotals."""
    return cohorts.utilization_by_cohort(
        create_models(spark, data_dir, settings).utilization_mart
    )


def approx_active_patient_counts(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Estimate distinct patient counts by month, encounter class and state."""
    models = create_models(spark, data_dir, settings)
    return cohorts.estimate_active_patients(
        models.stage_encounters, models.stage_patients
    )
