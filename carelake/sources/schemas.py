"""Explicit schemas for all inputs. Schema inference is never used."""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class RawTable:
    """An append-only table of flattened FHIR resources of one type.

    Attributes:
        columns: The flattened columns, resource id first. All except ``active`` are strings.
        time_columns: The columns containing clinical timestamp strings, primary column first.
        status_column: The column containing the resource's lifecycle status.
    """

    name: str
    resource_type: str
    columns: tuple[str, ...]
    time_columns: tuple[str, ...]
    status_column: str | None

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def staged_name(self) -> str:
        return self.name.replace("raw_", "stage_", 1)

    @property
    def count_column(self) -> str:
        """The name of the column that holds this table's resource count."""
        return self.name.replace("raw_", "n_", 1)

    @property
    def stored_columns(self) -> tuple[str, ...]:
        return (*self.columns, "_ingested_at", "_raw")

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {'boolean' if name == 'active' else 'string'}"
            for name in self.stored_columns
        )


PATIENTS = RawTable(
    name="raw_patients",
    resource_type="Patient",
    columns=(
        "patient_id",
        "family_name",
        "given_name",
        "birth_date",
        "gender",
        "postal_code",
        "city",
        "state",
        "active",
    ),
    time_columns=("birth_date",),
    status_column=None,
)
CONDITIONS = RawTable(
    name="raw_conditions",
    resource_type="Condition",
    columns=(
        "condition_id",
        "patient_id",
        "clinical_status",
        "verification_status",
        "code_system",
        "code",
        "display",
        "onset_datetime",
        "recorded_date",
    ),
    time_columns=("onset_datetime", "recorded_date"),
    status_column="clinical_status",
)
OBSERVATIONS = RawTable(
    name="raw_observations",
    resource_type="Observation",
    columns=(
        "observation_id",
        "patient_id",
        "status",
        "loinc_code",
        "display",
        "effective_datetime",
        "value_quantity",
        "value_unit",
        "value_code",
        "value_display",
        "interpretation",
    ),
    time_columns=("effective_datetime",),
    status_column="status",
)
ENCOUNTERS = RawTable(
    name="raw_encounters",
    resource_type="Encounter",
    columns=(
        "encounter_id",
        "patient_id",
        "status",
        "class_code",
        "class_display",
        "type_code",
        "type_display",
        "period_start",
        "period_end",
    ),
    time_columns=("period_start", "period_end"),
    status_column="status",
)
MEDICATION_REQUESTS = RawTable(
    name="raw_medication_requests",
    resource_type="MedicationRequest",
    columns=(
        "medication_request_id",
        "patient_id",
        "status",
        "intent",
        "rxnorm_code",
        "medication_display",
        "authored_on",
        "dosage_text",
    ),
    time_columns=("authored_on",),
    status_column="status",
)

FACT_TABLES = (CONDITIONS, OBSERVATIONS, ENCOUNTERS, MEDICATION_REQUESTS)
RAW_TABLES = (PATIENTS, *FACT_TABLES)
RESOURCE_TYPES = tuple(table.resource_type for table in RAW_TABLES)


def build_extra_raw_table(resource_type: str) -> RawTable:
    """Define a raw table for an extra resource type, flattening only resource and patient ids."""
    name = "raw" + re.sub("[A-Z]", lambda match: f"_{match[0].lower()}", resource_type)
    already_exists = resource_type in RESOURCE_TYPES or name in SCHEMAS
    if already_exists or not re.fullmatch("[A-Z][A-Za-z]*", resource_type):
        raise ValueError(f"{resource_type!r} cannot be added as a resource type")
    return RawTable(name, resource_type, ("resource_id", "patient_id"), (), None)


PREDICTIONS_SCHEMA = (
    "patient_id string, condition_type string, gap_risk_score double, high_risk_flag int, "
    "scored_at timestamp_ntz"
)

SCHEMAS = {
    **{table.name: table.schema for table in RAW_TABLES},
    "clinic_encounters": ENCOUNTERS.schema,
    "fhir_bundles": (
        "bundle_id bigint, patient_id string, query_status string, fetched_at timestamp_ntz, "
        "body string"
    ),
    "patient_requests": "patient_id string",
    "chronic_codes": "icd10_code string, condition_name string, condition_category string",
    "gap_outcomes": (
        "patient_id string, condition_type string, age int, n_chronic_conditions int, "
        "n_ed_visits_12mo int, n_ip_visits_12mo int, days_since_last_encounter int, "
        "days_since_gap_obs int, n_active_medications int, n_unique_providers_12mo int, "
        "gender string, urban_rural_classification string, gap_closed_30d int"
    ),
    "stored_scores": (
        "patient_id string, condition_type string, gap_risk_score double, "
        "high_risk_flag boolean, scored_at timestamp_ntz"
    ),
    "prediction_drops": f"{PREDICTIONS_SCHEMA}, run_date date",
    "product_events": (
        "event_id bigint, event_name string, distinct_id string, properties string, "
        "occurred_at timestamp_ntz, received_at timestamp_ntz"
    ),
}
