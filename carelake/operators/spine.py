"""The patient spine: one row per patient, on which every mart is built."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from carelake.functions.times import days_since
from carelake.operators.keyed import aggregate_by_key
from carelake.settings import RunSettings
from carelake.vocabulary import AMBULATORY, EMERGENCY, INPATIENT

# Maps diagnosis categories to spine flag columns. Not every category has a flag.
CATEGORY_FLAGS = {
    "diabetes_t2": "has_diabetes_t2",
    "diabetes_t1": "has_diabetes_t1",
    "hypertension": "has_hypertension",
    "mental_health": "has_mental_health_dx",
    "ckd": "has_ckd",
}

_DEMOGRAPHICS = (
    "patient_id",
    "last_name",
    "first_name",
    "birth_date",
    "age_years",
    "gender",
    "postal_code",
    "zip3",
    "state",
    "urban_rural_classification",
)


def summarize_conditions(conditions: DataFrame) -> DataFrame:
    return aggregate_by_key(
        conditions,
        ["patient_id"],
        "condition_id",
        distinct={
            "n_conditions_total": lit(True),
            "n_chronic_conditions": col("is_chronic_condition"),
            "n_active_conditions": col("clinical_status") == "active",
        },
        maxima={
            flag: col("condition_category") == category
            for category, flag in CATEGORY_FLAGS.items()
        },
    )


def summarize_encounters(encounters: DataFrame) -> DataFrame:
    is_recent = col("is_last_12mo")
    class_code = col("class_code")
    return aggregate_by_key(
        encounters,
        ["patient_id"],
        "encounter_id",
        distinct={
            "n_encounters_total": lit(True),
            "n_encounters_12mo": is_recent,
            "n_ed_visits_12mo": is_recent & (class_code == EMERGENCY),
            "n_ip_visits_12mo": is_recent & (class_code == INPATIENT),
            "n_ambulatory_visits_12mo": is_recent & (class_code == AMBULATORY),
        },
        maxima={"last_encounter_date": col("period_start")},
    )


def count_encounter_types(encounters: DataFrame) -> DataFrame:
    """Count distinct encounter types per patient as a proxy for the number of providers."""
    return encounters.groupBy("patient_id").agg(
        count_distinct("type_code").alias("n_unique_encounter_types")
    )


def summarize_medications(medications: DataFrame) -> DataFrame:
    return aggregate_by_key(
        medications,
        ["patient_id"],
        "medication_request_id",
        distinct={
            "n_medications_total": lit(True),
            "n_active_medications": col("status") == "active",
        },
    )


def summarize_resources(resources: DataFrame, name: str) -> DataFrame:
    """Count each patient's distinct resources of an additional type, as the column ``name``."""
    return aggregate_by_key(
        resources, ["patient_id"], "resource_id", distinct={name: lit(True)}
    )


def attach_summary(patients: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join a one-row-per-patient summary, filling null counts with 0 and flags with false."""
    type_defaults = {"bigint": 0, "boolean": False}
    fill_values = {
        name: type_defaults[dtype]
        for name, dtype in summary.dtypes
        if dtype in type_defaults
    }
    return patients.join(summary, "patient_id", "left").fillna(fill_values)


def patient_spine(
    patients: DataFrame,
    conditions: DataFrame,
    encounters: DataFrame,
    medications: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Join patient demographics with condition, encounter and medication summaries.

    Fact tables are aggregated to one row per patient before joining. The joins therefore have
    no skew and reuse the aggregates' partitioning, and Catalyst prunes any summary, including
    its scan, whose columns a query does not use.
    """
    return (
        patients.select(*_DEMOGRAPHICS)
        .transform(attach_summary, summarize_conditions(conditions))
        .transform(attach_summary, summarize_encounters(encounters))
        .withColumn(
            "days_since_last_encounter",
            days_since(col("last_encounter_date"), settings.as_of),
        )
        .transform(attach_summary, count_encounter_types(encounters))
        .transform(attach_summary, summarize_medications(medications))
    )
