"""Staging models that cast, clean and classify raw columns and filter out invalid rows.

Each model is defined once, as SQL over named tables. The catalog views use that SQL, and the
``stage_`` functions apply it to batch and streaming DataFrames.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, upper, when

from carelake import vocabulary
from carelake.functions import sql
from carelake.functions.text import contains_any, first_label
from carelake.functions.times import read_time
from carelake.operators.keyed import evaluate_once
from carelake.settings import RunSettings
from carelake.sources.schemas import (
    CONDITIONS,
    ENCOUNTERS,
    MEDICATION_REQUESTS,
    OBSERVATIONS,
    RawTable,
)

# Tables whose rows require a parseable clinical timestamp.
_TABLES_REQUIRING_TIMESTAMP = (OBSERVATIONS, ENCOUNTERS)

# Tie-breakers, compared in ascending order, for a patient's records with the same ingestion time.
_PATIENT_TIE_BREAK = (
    "last_name",
    "first_name",
    "birth_date",
    "gender",
    "postal_code",
    "city",
    "state",
    "urban_rural_classification",
    "active",
)

_LOAD_TIME = f"{sql.parse_timestamp('_ingested_at')} AS _ingested_at"


def _status_rules(table: RawTable) -> dict[str, str]:
    """Return the SQL predicate each status column must satisfy for staging, in validation order."""
    status = f"lower({table.status_column})"
    if table == CONDITIONS:
        is_withdrawn = sql.is_in(
            "lower(verification_status)", vocabulary.WITHDRAWN_VERIFICATIONS
        )
        return {
            "clinical_status": sql.is_in(status, vocabulary.CLINICAL_STATUSES),
            "verification_status": f"NOT {is_withdrawn}",
        }
    if table == OBSERVATIONS:
        return {
            "status": f"NOT {sql.is_in(status, vocabulary.WITHDRAWN_OBSERVATION_STATUSES)}"
        }
    if table == ENCOUNTERS:
        return {"status": f"{status} = 'finished'"}
    return {
        "intent": sql.is_in("lower(intent)", vocabulary.ORDER_INTENTS),
        "status": sql.is_in(status, vocabulary.MEDICATION_STATUSES),
    }


def _valid_rows_sql(raw: str, table: RawTable) -> str:
    predicate = " AND ".join(_status_rules(table).values())
    if table not in _TABLES_REQUIRING_TIMESTAMP:
        return f"SELECT * FROM {raw} WHERE {predicate}"
    column = table.time_columns[0]
    # Explode a single-element array so the optimizer does not repeat the parsing in every filter.
    return f"""
        SELECT * EXCEPT ({column}, moment), moment AS {column}
        FROM {raw} LATERAL VIEW explode(array({sql.parse_timestamp(column)})) parsed AS moment
        WHERE {predicate} AND moment IS NOT NULL
    """


def filter_valid_rows(raw: DataFrame, table: RawTable) -> DataFrame:
    """Return the raw rows that pass validation, with any required clinical timestamp parsed."""
    return sql.run_query(partial(_valid_rows_sql, table=table), raw)


def filter_rejected_rows(raw: DataFrame, table: RawTable) -> DataFrame:
    """Return rejected raw rows with the first failing column (``reason``) and its ``raw_value``."""
    rules = {column: expr(rule) for column, rule in _status_rules(table).items()}
    if table in _TABLES_REQUIRING_TIMESTAMP:
        rules[table.time_columns[0]] = read_time(table.time_columns[0]).isNotNull()
    reason = first_label(
        {column: ~rule.eqNullSafe(True) for column, rule in rules.items()}
    )
    raw_value = coalesce(
        *[when(col("reason") == column, col(column)) for column in rules]
    )
    return (
        evaluate_once(raw, "reason", reason)
        .filter(col("reason").isNotNull())
        .withColumn("raw_value", raw_value)
    )


def _clean_columns_sql(*columns: str) -> str:
    return ", ".join(f"{sql.trim_to_null(column)} AS {column}" for column in columns)


def _lowercase_columns_sql(*columns: str) -> str:
    return ", ".join(f"lower({column}) AS {column}" for column in columns)


def age_sql(settings: RunSettings) -> str:
    """Build SQL for the age a patient reaches in the calendar year of the run."""
    return f"{settings.as_of.year} - year(birth_date)"


def _latest_patients_sql(raw: str, settings: RunSettings) -> str:
    """Build SQL that selects the latest record for each patient.

    Uses an aggregate instead of a window, so a hot key shuffles only one row per task and the
    query supports streaming.
    """
    area_rules = {
        name: sql.is_in("left(postal_code, 1)", digits)
        for name, digits in vocabulary.AREA_DIGITS.items()
    }
    cleaned_sql = f"""
        SELECT patient_id,
               {sql.trim_to_null("family_name")} AS last_name,
               {sql.trim_to_null("given_name")} AS first_name,
               {sql.parse_date("birth_date")} AS birth_date,
               {_lowercase_columns_sql("gender")},
               {_clean_columns_sql("postal_code", "city")},
               upper({sql.trim_to_null("state")}) AS state,
               {sql.case_when(area_rules, vocabulary.DEFAULT_AREA)} AS urban_rural_classification,
               active,
               {_LOAD_TIME}
        FROM {raw}
    """
    recency_keys = "isnull(_ingested_at), TIMESTAMP_NTZ '1970-01-01' - _ingested_at"
    tie_breakers = ", ".join(
        f"isnull({column}), {column}" for column in _PATIENT_TIE_BREAK
    )
    latest_sql = f"""
        SELECT patient_id, count(*) AS n_records,
               min(struct({recency_keys}, {tie_breakers}, _ingested_at)) AS record
        FROM ({cleaned_sql})
        GROUP BY patient_id
    """
    return f"""
        SELECT patient_id, last_name, first_name, birth_date, {age_sql(settings)} AS age_years,
               gender, postal_code, left(postal_code, 3) AS zip3, city, state,
               urban_rural_classification, active, _ingested_at, n_records
        FROM (SELECT patient_id, n_records, record.* FROM ({latest_sql}))
    """


def patients_sql(raw: str, settings: RunSettings) -> str:
    return f"SELECT * EXCEPT (n_records) FROM ({_latest_patients_sql(raw, settings)})"


def get_latest_patients(raw: DataFrame, settings: RunSettings) -> DataFrame:
    """Return each patient's latest cleaned record, with ``n_records``. Supports streaming."""
    return sql.run_query(partial(_latest_patients_sql, settings=settings), raw)


def stage_patients(raw: DataFrame, settings: RunSettings) -> DataFrame:
    """Stage one row per patient id, with age and urban/rural classification."""
    return sql.run_query(partial(patients_sql, settings=settings), raw)


def is_icd10(system: Column) -> Column:
    return contains_any(upper(system), vocabulary.ICD10_SYSTEM_NAMES)


def is_snomed(system: Column) -> Column:
    return upper(system).contains(vocabulary.SNOMED_SYSTEM_NAME)


def subcodes_sql(raw_conditions: str, chronic_codes: str) -> str:
    """Build SQL that selects the codes in use that start with a listed chronic code.

    Exploding each code into its prefixes makes this an equi-join.
    """
    return f"""
        SELECT DISTINCT code AS icd10_code
        FROM (SELECT DISTINCT code FROM {raw_conditions} WHERE code != '')
        LATERAL VIEW explode(sequence(1, length(code))) prefixes AS characters
        WHERE left(code, characters) IN (SELECT icd10_code FROM {chronic_codes})
    """


def conditions_sql(raw: str, chronic_codes: str) -> str:
    system = "upper(code_system)"
    onset = sql.parse_timestamp("onset_datetime")
    category_rules = {
        name: f"startswith(icd10_code, {sql.quoted(prefix)})"
        for name, prefix in vocabulary.CONDITION_CATEGORY_PREFIXES.items()
    }

    def extract_code_sql(*system_names: str) -> str:
        return f"CASE WHEN {sql.contains_any(system, system_names)} THEN code END"

    typed_sql = f"""
        SELECT condition_id, patient_id,
               {_lowercase_columns_sql("clinical_status", "verification_status")},
               {system} AS code_system, code AS condition_code, display AS condition_display,
               {extract_code_sql(*vocabulary.ICD10_SYSTEM_NAMES)} AS icd10_code,
               {extract_code_sql(vocabulary.SNOMED_SYSTEM_NAME)} AS snomed_code,
               {onset} AS onset_datetime,
               trunc(date({onset}), 'month') AS onset_month,
               {sql.parse_date("recorded_date")} AS recorded_date,
               {_LOAD_TIME}
        FROM ({_valid_rows_sql(raw, CONDITIONS)})
    """
    # The planner broadcasts the chronic code list based on its file size.
    chronic_codes_sql = (
        f"SELECT icd10_code FROM {chronic_codes} WHERE icd10_code IS NOT NULL"
    )
    return f"""
        SELECT *,
               CASE WHEN icd10_code IS NOT NULL THEN icd10_code IN ({chronic_codes_sql}) END
                   AS is_chronic_condition,
               {sql.case_when(category_rules, vocabulary.OTHER)} AS condition_category
        FROM ({typed_sql})
    """


def stage_conditions(raw: DataFrame, chronic_codes: DataFrame) -> DataFrame:
    """Stage conditions with a valid status, adding standard codes, a chronic flag and category."""
    return sql.run_query(conditions_sql, raw, chronic_codes)


def observations_sql(raw: str) -> str:
    def build_in_predicates(column: str, values_by_category: dict) -> dict[str, str]:
        return {
            name: sql.is_in(column, values)
            for name, values in values_by_category.items()
        }

    category_rules = {
        **build_in_predicates("loinc_code", vocabulary.MEASUREMENT_CODES),
        "sdoh_screening": f"startswith(loinc_code, {sql.quoted(vocabulary.SDOH_CODE_PREFIX)})",
        **build_in_predicates("value_unit", vocabulary.CATEGORY_UNITS),
    }
    return f"""
        SELECT observation_id, patient_id,
               {_lowercase_columns_sql("status")},
               {_clean_columns_sql("loinc_code", "display")},
               effective_datetime, date(effective_datetime) AS effective_date,
               {sql.parse_number("value_quantity")} AS value_quantity,
               {_clean_columns_sql("value_unit", "value_code", "value_display")},
               upper({sql.trim_to_null("interpretation")}) AS interpretation_code,
               {sql.case_when(category_rules, vocabulary.OTHER)} AS observation_category,
               {_LOAD_TIME}
        FROM ({_valid_rows_sql(raw, OBSERVATIONS)})
    """


def stage_observations(raw: DataFrame) -> DataFrame:
    """Stage and categorize lab results, vital signs and screenings with a clinical timestamp."""
    return sql.run_query(observations_sql, raw)


def encounters_sql(raw: str, settings: RunSettings) -> str:
    """Build the encounter staging SQL.

    Encounter length counts the hour boundaries crossed: 10:59 to 11:01 gives 1.
    """
    start_date = "date(period_start)"
    end_ts = sql.parse_timestamp("period_end")
    hours = f"24L * datediff(date({end_ts}), {start_date}) + hour({end_ts}) - hour(period_start)"
    is_emergency = f"upper(class_code) = {sql.quoted(vocabulary.EMERGENCY)}"
    is_unavoidable = sql.contains_any(
        "lower(type_display)", vocabulary.UNAVOIDABLE_EMERGENCIES
    )
    opening_hour, closing_hour = vocabulary.OFFICE_HOURS
    return f"""
        SELECT encounter_id, patient_id,
               {_lowercase_columns_sql("status")},
               upper({sql.trim_to_null("class_code")}) AS class_code,
               {_clean_columns_sql("class_display", "type_code", "type_display")},
               period_start, {end_ts} AS period_end, {start_date} AS encounter_date,
               {hours} AS encounter_length_hours,
               weekday({start_date}) >= 5 AS is_weekend_encounter,
               hour(period_start) NOT BETWEEN {opening_hour} AND {closing_hour} AS is_after_hours,
               {is_emergency} AND NOT {is_unavoidable} AS is_potentially_preventable_ed,
               {start_date} >= DATE '{settings.lookback_start}' AS is_last_12mo,
               {_LOAD_TIME}
        FROM ({_valid_rows_sql(raw, ENCOUNTERS)})
    """


def stage_encounters(raw: DataFrame, settings: RunSettings) -> DataFrame:
    """Stage finished encounters with their length and the flags used by utilization metrics."""
    return sql.run_query(partial(encounters_sql, settings=settings), raw)


def medications_sql(raw: str, settings: RunSettings) -> str:
    drug_name = "lower(medication_display)"
    authored_on = sql.parse_date("authored_on")
    drug_class_rules = {
        label: sql.contains_any(drug_name, drugs)
        for label, drugs in vocabulary.DRUG_CLASSES.items()
    }
    return f"""
        SELECT medication_request_id, patient_id,
               {_lowercase_columns_sql("status", "intent")},
               {_clean_columns_sql("rxnorm_code", "medication_display")},
               {authored_on} AS authored_on,
               {authored_on} >= DATE '{settings.lookback_start}' AS is_last_12mo,
               {_clean_columns_sql("dosage_text")},
               {sql.case_when(drug_class_rules, vocabulary.OTHER)} AS medication_class,
               {sql.contains_any(drug_name, vocabulary.HIGH_RISK_DRUGS)} AS is_beers_criteria_med,
               {_LOAD_TIME}
        FROM ({_valid_rows_sql(raw, MEDICATION_REQUESTS)})
    """


def stage_medications(raw: DataFrame, settings: RunSettings) -> DataFrame:
    """Stage medication orders with a drug class and Beers Criteria (geriatric risk) flag."""
    return sql.run_query(partial(medications_sql, settings=settings), raw)


def resources_sql(raw: str) -> str:
    return f"SELECT resource_id, patient_id, {_LOAD_TIME}, _raw FROM {raw}"


def stage_resources(raw: DataFrame) -> DataFrame:
    """Stage all rows of an additional resource type, beyond the five standard ones."""
    return sql.run_query(resources_sql, raw)
