"""Queries for staging models and patient-level summaries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import clinical_review, diagnoses, flatten, identity
from carelake.plans.context import DEFAULT_RUN, create_models
from carelake.settings import RunSettings
from carelake.sources.tables import read_table


def stage_patients(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the latest record for each patient, typed and cleaned."""
    return create_models(spark, data_dir, settings).stage_patients


def stage_conditions(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return valid diagnoses with standardized codes, chronic flag and category."""
    return create_models(spark, data_dir, settings).stage_conditions


def stage_observations(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return dated lab results, vital signs and screenings with their category."""
    return create_models(spark, data_dir, settings).stage_observations


def stage_encounters(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return finished encounters with their duration and timing flags."""
    return create_models(spark, data_dir, settings).stage_encounters


def stage_medications(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return medication orders with drug class and high-risk flag."""
    return create_models(spark, data_dir, settings).stage_medications


def dedup_conditions(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Deduplicate diagnoses reported by multiple health information exchanges."""
    return create_models(spark, data_dir, settings).dedup_conditions


def patient_spine(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return one row per patient with summaries of diagnoses, visits and medications."""
    return create_models(spark, data_dir, settings).patient_spine


def patient_spine_deduped(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Build the spine from deduplicated diagnoses, treating subcodes of chronic codes as chronic."""
    dedup_settings = replace(settings, count_deduplicated=True, chronic_subcodes=True)
    return patient_spine(spark, data_dir, dedup_settings)


def chronic_burden_deduped(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compare each patient's chronic condition count before and after deduplication."""
    models = create_models(spark, data_dir, settings)
    return diagnoses.compute_chronic_burden(
        models.patient_spine, models.dedup_conditions, models.chronic_subcodes
    )


def snomed_crosswalk_recovery(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Map each SNOMED code in use to an ICD-10 chapter inferred from dual-coded diagnoses."""
    models = create_models(spark, data_dir, settings)
    crosswalk = diagnoses.build_snomed_crosswalk(models.read("raw_conditions"))
    return diagnoses.compute_crosswalk_recovery(models.stage_conditions, crosswalk)


def elderly_medication_review(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Report polypharmacy and high-risk drugs among patients aged 65 and over."""
    models = create_models(spark, data_dir, settings)
    return clinical_review.build_elderly_medication_review(
        models.stage_patients, models.stage_medications
    )


def approx_observation_quantiles(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compute approximate quantiles of observation values by test and unit."""
    models = create_models(spark, data_dir, settings)
    return clinical_review.compute_observation_quantiles(models.stage_observations)


def backfill_observation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the individual components of panel observations from the stored JSON."""
    return flatten.extract_observation_components(
        read_table(spark, data_dir, "raw_observations")
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient IDs that belong to the same person by matching demographics."""
    return identity.build_identity_clusters(read_table(spark, data_dir, "raw_patients"))
