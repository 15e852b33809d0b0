"""Flatten FHIR resources into the text columns of the raw tables.

Each resource is parsed into its fields once. Every path is then extracted independently, so a
malformed field yields null without affecting other columns.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    posexplode,
    replace,
    transform,
    when,
)

from carelake.functions.binding import let
from carelake.functions.json_text import (
    as_text,
    get_array_at_path,
    find_first_element,
    parse_object,
    get_scalar_at_path,
    get_json_at_path,
)
from carelake.functions.text import empty_to_null, read_number
from carelake.functions.times import parse_date
from carelake.operators.keyed import evaluate_once
from carelake.operators.staging import filter_valid_rows
from carelake.sources.schemas import (
    CONDITIONS,
    ENCOUNTERS,
    FACT_TABLES,
    MEDICATION_REQUESTS,
    OBSERVATIONS,
    PATIENTS,
    RawTable,
)

# A flat column is either the text at a JSON path or a function of the parsed resource.
ColumnSource = str | Callable[[Column], Column]


def _subject_id(resource: Column) -> Column:
    subject = get_scalar_at_path(resource, "$.subject.reference")
    return coalesce(replace(subject, lit("Patient/")), lit(""))


def _given_names(patient: Column) -> Column:
    return concat_ws(
        " ", transform(get_array_at_path(patient, "$.name[0].given"), as_text)
    )


def _is_active(patient: Column) -> Column:
    """Return the ``active`` flag, defaulting to true if absent. An explicit null stays null."""
    active_json = coalesce(get_json_at_path(patient, "$.active"), lit("true"))
    return when(active_json.isin("true", "false"), active_json == "true")


def _onset(condition: Column) -> Column:
    onset_datetime = empty_to_null(get_scalar_at_path(condition, "$.onsetDateTime"))
    return coalesce(
        onset_datetime, get_scalar_at_path(condition, "$.onsetPeriod.start")
    )


def _loinc_code(coded: Column) -> Column:
    is_loinc = get_scalar_at_path(coded, "$.code.coding[0].system").contains("loinc")
    return when(is_loinc, get_scalar_at_path(coded, "$.code.coding[0].code"))


def _rxnorm_field(request: Column, field: str) -> Column:
    coding = find_first_element(
        request,
        "$.medicationCodeableConcept.coding",
        lambda element: lower(get_scalar_at_path(element, "$.system")).contains(
            "rxnorm"
        ),
    )
    return let(coding, lambda element: get_scalar_at_path(element, f"$.{field}"))


def _medication_name(request: Column) -> Column:
    display = empty_to_null(_rxnorm_field(request, "display"))
    return coalesce(
        display, get_scalar_at_path(request, "$.medicationCodeableConcept.text")
    )


COLUMN_SOURCES: dict[RawTable, dict[str, ColumnSource]] = {
    PATIENTS: {
        "patient_id": "$.id",
        "family_name": "$.name[0].family",
        "given_name": _given_names,
        "birth_date": "$.birthDate",
        "gender": "$.gender",
        "postal_code": "$.address[0].postalCode",
        "city": "$.address[0].city",
        "state": "$.address[0].state",
        "active": _is_active,
    },
    CONDITIONS: {
        "condition_id": "$.id",
        "patient_id": _subject_id,
        "clinical_status": "$.clinicalStatus.coding[0].code",
        "verification_status": "$.verificationStatus.coding[0].code",
        "code_system": "$.code.coding[0].system",
        "code": "$.code.coding[0].code",
        "display": "$.code.coding[0].display",
        "onset_datetime": _onset,
        "recorded_date": "$.recordedDate",
    },
    OBSERVATIONS: {
        "observation_id": "$.id",
        "patient_id": _subject_id,
        "status": "$.status",
        "loinc_code": _loinc_code,
        "display": "$.code.coding[0].display",
        "effective_datetime": "$.effectiveDateTime",
        "value_quantity": "$.valueQuantity.value",
        "value_unit": "$.valueQuantity.unit",
        "value_code": "$.valueCodeableConcept.coding[0].code",
        "value_display": "$.valueCodeableConcept.coding[0].display",
        "interpretation": "$.interpretation[0].coding[0].code",
    },
    ENCOUNTERS: {
        "encounter_id": "$.id",
        "patient_id": _subject_id,
        "status": "$.status",
        "class_code": "$.class.code",
        "class_display": "$.class.display",
        "type_code": "$.type[0].coding[0].code",
        "type_display": "$.type[0].coding[0].display",
        "period_start": "$.period.start",
        "period_end": "$.period.end",
    },
    MEDICATION_REQUESTS: {
        "medication_request_id": "$.id",
        "patient_id": _subject_id,
        "status": "$.status",
        "intent": "$.intent",
        "rxnorm_code": lambda request: _rxnorm_field(request, "code"),
        "medication_display": _medication_name,
        "authored_on": "$.authoredOn",
        "dosage_text": "$.dosageInstruction[0].text",
    },
}

_GENERIC_RESOURCE_SOURCES: dict[str, ColumnSource] = {
    "resource_id": "$.id",
    "patient_id": _subject_id,
}


def _extract_column(table: RawTable, name: str) -> Column:
    source = COLUMN_SOURCES.get(table, _GENERIC_RESOURCE_SOURCES)[name]
    resource = col("resource")
    return (
        get_scalar_at_path(resource, source)
        if isinstance(source, str)
        else source(resource)
    )


def with_parsed_resource(resources: DataFrame) -> DataFrame:
    """Add ``resource``, the parsed form of ``resource_json``."""
    return evaluate_once(resources, "resource", parse_object(col("resource_json")))


def flatten(resources: DataFrame, table: RawTable) -> DataFrame:
    """Flatten resources of ``table``'s type, keeping their bundle position and ``_raw`` JSON."""
    parsed = with_parsed_resource(
        resources.filter(col("resource_type") == table.resource_type)
    )
    return parsed.select(
        "bundle_id",
        "entry_index",
        *[_extract_column(table, name).alias(name) for name in table.columns],
        col("resource_json").alias("_raw"),
    )


def raw_rows(resources: DataFrame, table: RawTable, ingested_at: str) -> DataFrame:
    """Flatten resources into ``table``'s stored schema, adding the ingestion timestamp string."""
    flattened = flatten(resources, table).withColumn("_ingested_at", lit(ingested_at))
    return flattened.select(*table.stored_columns)


def filter_by_date_range(
    resources: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Drop resources whose clinical date is outside the inclusive date range.

    Patients and undated resources are kept. ``resource_id``, ``patient_id`` and ``clinical_date``
    are added.
    """
    resource_type = col("resource_type")
    resource = col("resource")
    raw_timestamp = coalesce(
        *[
            when(
                resource_type == table.resource_type,
                _extract_column(table, table.time_columns[0]),
            )
            for table in FACT_TABLES
        ]
    )
    resource_id = get_scalar_at_path(resource, "$.id")
    clinical_date = col("clinical_date")
    patient_id = when(resource_type == PATIENTS.resource_type, resource_id).otherwise(
        _subject_id(resource)
    )
    return (
        evaluate_once(
            with_parsed_resource(resources), "clinical_date", parse_date(raw_timestamp)
        )
        .filter(
            clinical_date.isNull()
            | clinical_date.between(
                start_date or clinical_date, end_date or clinical_date
            )
        )
        .withColumns({"resource_id": resource_id, "patient_id": patient_id})
        .drop("resource")
    )


def extract_observation_components(raw_observations: DataFrame) -> DataFrame:
    """Explode panels such as blood pressure into their components, stored only in ``_raw``."""
    raw_json = col("_raw")
    # Most observations are not panels, so parse only JSON that may contain the key, plain or escaped.
    panels = raw_observations.filter(
        raw_json.contains("component") | raw_json.contains("\\u00")
    )
    components = let(
        parse_object(raw_json), lambda panel: get_array_at_path(panel, "$.component")
    )
    component = col("component")
    return (
        filter_valid_rows(panels, OBSERVATIONS)
        .select("*", posexplode(components).alias("component_index", "component"))
        .transform(evaluate_once, "component", parse_object(component))
        .select(
            "observation_id",
            "patient_id",
            "effective_datetime",
            "component_index",
            _loinc_code(component).alias("loinc_code"),
            read_number(get_scalar_at_path(component, "$.valueQuantity.value")).alias(
                "value_quantity"
            ),
            get_scalar_at_path(component, "$.valueQuantity.unit").alias("value_unit"),
        )
    )
