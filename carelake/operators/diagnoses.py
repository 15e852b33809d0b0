"""Deduplication, chronic burden and code mapping for diagnoses from multiple exchanges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    length,
    lit,
    min_by,
    struct,
    substring,
)

from carelake.functions.binding import let
from carelake.functions.json_text import (
    find_first_element,
    parse_object,
    get_scalar_at_path,
)
from carelake.functions.sql import run_query
from carelake.functions.times import descending_time_key
from carelake.operators.keyed import deduplicate_by_key, evaluate_once, aggregate_by_key
from carelake.operators.staging import is_icd10, is_snomed, subcodes_sql
from carelake.session import materialize

DIAGNOSIS_KEY = ("patient_id", "icd10_chapter", "onset_month")


def _chapter(icd10_code: Column | str) -> Column:
    return substring(icd10_code, 1, 3)


def dedup_conditions(conditions: DataFrame) -> DataFrame:
    """Deduplicate conditions by patient, ICD-10 chapter and onset month. Supports streaming input.

    Each exchange sends its own copy of a diagnosis. The most specific code is kept, with ties
    broken by the earliest record. ``source_hie_count`` is the number of source rows for the key.
    """
    icd10_conditions = conditions.filter(col("icd10_code").isNotNull())
    order_by = [
        -length("icd10_code"),
        "onset_datetime",
        "recorded_date",
        "condition_id",
        descending_time_key("_ingested_at"),
        "icd10_code",
        "clinical_status",
        "verification_status",
        "code_system",
        "condition_display",
    ]
    deduplicated = deduplicate_by_key(
        icd10_conditions.withColumn("icd10_chapter", _chapter("icd10_code")),
        DIAGNOSIS_KEY,
        order_by,
        count_as="source_hie_count",
    )
    month = substring(col("onset_month").cast("string"), 1, 7)
    return deduplicated.select(
        "condition_id",
        "patient_id",
        "clinical_status",
        "verification_status",
        "code_system",
        "condition_code",
        "condition_display",
        "icd10_code",
        "snomed_code",
        "icd10_chapter",
        "onset_datetime",
        "onset_month",
        "recorded_date",
        "is_chronic_condition",
        "condition_category",
        "source_hie_count",
        (col("source_hie_count") > 1).alias("multi_hie_confirmed"),
        concat_ws("|", "patient_id", "icd10_chapter", month).alias("dedup_key"),
        "_ingested_at",
    )


def chronic_subcodes(raw_conditions: DataFrame, chronic_codes: DataFrame) -> DataFrame:
    """Return the ``icd10_code`` values in the data that start with a listed chronic code.

    The result is materialized so that the planner knows its size and diagnoses need only a lookup.
    """
    return materialize(run_query(subcodes_sql, raw_conditions, chronic_codes))


def compute_chronic_burden(
    spine: DataFrame, deduplicated: DataFrame, subcodes: DataFrame
) -> DataFrame:
    """Count deduplicated chronic diagnoses per patient, alongside the spine's pre-dedup count."""
    diagnoses = deduplicated.withColumn(
        "has_chronic_prefix", col("icd10_code").isin(subcodes)
    )
    counts = aggregate_by_key(
        diagnoses,
        ["patient_id"],
        "icd10_chapter",
        distinct={"n_chronic_chapters": col("has_chronic_prefix")},
        sums={
            "n_diagnoses": lit(1),
            "n_multi_confirmed": col("multi_hie_confirmed").cast("int"),
            "n_chronic_exact": col("is_chronic_condition").cast("int"),
            "n_chronic_prefix": col("has_chronic_prefix").cast("int"),
        },
    )
    return (
        spine.join(counts, "patient_id", "left")
        .select(
            "patient_id",
            col("n_chronic_conditions").alias("n_chronic_staged"),
            "n_diagnoses",
            "n_multi_confirmed",
            "n_chronic_exact",
            "n_chronic_prefix",
            "n_chronic_chapters",
        )
        .fillna(0)
    )


def build_snomed_crosswalk(raw_conditions: DataFrame) -> DataFrame:
    """Map each SNOMED code to its most frequent ICD-10 chapter among dual-coded diagnoses."""

    def extract_code(is_system: Callable[[Column], Column]) -> Column:
        coding = find_first_element(
            col("resource"),
            "$.code.coding",
            lambda x: is_system(get_scalar_at_path(x, "$.system")),
        )
        return let(coding, lambda matched: get_scalar_at_path(matched, "$.code"))

    pair_counts = (
        raw_conditions.transform(evaluate_once, "resource", parse_object(col("_raw")))
        .transform(evaluate_once, "snomed_code", extract_code(is_snomed))
        .filter(col("snomed_code").isNotNull())
        .transform(evaluate_once, "icd10_chapter", _chapter(extract_code(is_icd10)))
        .filter(col("icd10_chapter").isNotNull())
        .groupBy("snomed_code", "icd10_chapter")
        .agg(count("*").alias("votes"))
    )
    sort_key = struct(-col("votes"), "icd10_chapter")
    return pair_counts.groupBy("snomed_code").agg(
        min_by("icd10_chapter", sort_key).alias("icd10_chapter"),
        F.max("votes").alias("n_votes"),
        F.sum("votes").alias("n_votes_total"),
    )


def compute_crosswalk_recovery(
    conditions: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Count the SNOMED-coded diagnoses that deduplication misses, with their crosswalk mapping."""
    snomed_counts = aggregate_by_key(
        conditions.filter(col("snomed_code").isNotNull()),
        ["snomed_code"],
        "patient_id",
        distinct={"n_patients": lit(True)},
        sums={"n_staged_rows": lit(1)},
    )
    return (
        snomed_counts.join(crosswalk, "snomed_code", "left")
        .select(*crosswalk.columns, "n_staged_rows", "n_patients")
        .fillna(0)
    )
