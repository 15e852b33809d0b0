"""Medication reviews and distributions of observation values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    sort_array,
)

from carelake.functions.quantiles import approx_quantiles
from carelake.operators.keyed import aggregate_by_key
from carelake.vocabulary import ELDERLY_AGE

POLYPHARMACY_DRUGS = 5
RESULT_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_elderly_medication_review(
    patients: DataFrame, medications: DataFrame
) -> DataFrame:
    """Count active and high-risk medications and flag polypharmacy per patient aged 65 or over.

    Patients with no active medications are excluded.
    """
    active_medications = medications.filter(col("status") == "active")
    order_counts = aggregate_by_key(
        active_medications,
        ["patient_id"],
        "medication_request_id",
        distinct={
            "n_active_medications": lit(True),
            "n_high_risk": col("is_beers_criteria_med"),
        },
    )
    drug_summary = active_medications.groupBy("patient_id").agg(
        count_distinct("rxnorm_code").alias("n_distinct_drugs"),
        sort_array(collect_set("medication_class")).alias("medication_classes"),
    )
    return (
        patients.filter(col("age_years") >= ELDERLY_AGE)
        .join(order_counts, "patient_id")
        .join(drug_summary, "patient_id")
        .select(
            "patient_id",
            "age_years",
            "n_active_medications",
            "n_distinct_drugs",
            "n_high_risk",
            "medication_classes",
            (col("n_distinct_drugs") >= POLYPHARMACY_DRUGS).alias("is_polypharmacy"),
        )
    )


def compute_observation_quantiles(observations: DataFrame) -> DataFrame:
    """Compute approximate quantiles per test and unit; min and max expose implausible values."""
    return (
        observations.groupBy("loinc_code", "value_unit")
        .agg(
            count("value_quantity").alias("n_values"),
            F.min("value_quantity").alias("min_value"),
            F.max("value_quantity").alias("max_value"),
            *approx_quantiles("value_quantity", RESULT_QUANTILES),
        )
        .filter(col("loinc_code").isNotNull() & (col("n_values") > 0))
    )
