"""Clinical code lists and thresholds used by the models."""

from typing import NamedTuple

OTHER = "other"

# FHIR status and intent codes.
CLINICAL_STATUSES = (
    "active",
    "recurrence",
    "relapse",
    "inactive",
    "remission",
    "resolved",
)
WITHDRAWN_VERIFICATIONS = ("entered-in-error", "refuted")
OBSERVATION_STATUSES = (
    "registered",
    "preliminary",
    "final",
    "amended",
    "corrected",
    "cancelled",
    "entered-in-error",
    "unknown",
)
WITHDRAWN_OBSERVATION_STATUSES = ("entered-in-error", "cancelled")
ORDER_INTENTS = ("order", "original-order", "reflex-order", "filler-order")
MEDICATION_STATUSES = ("active", "completed", "stopped", "on-hold")
GENDERS = ("male", "female", "other", "unknown")

# Area class by the first character of the postal code.
AREA_DIGITS = {
    "urban": ("0", "1", "2", "3", "6", "7", "8", "9"),
    "suburban": ("4", "5"),
}
DEFAULT_AREA = "rural"

# Keywords that identify a coding system from its uppercased name.
ICD10_SYSTEM_NAMES = ("ICD-10", "ICD10")
SNOMED_SYSTEM_NAME = "SNOMED"

# Diagnosis categories by ICD-10 prefix.
CONDITION_CATEGORY_PREFIXES = {
    "diabetes_t2": "E11",
    "diabetes_t1": "E10",
    "hypertension": "I10",
    "mental_health": "F3",
    "asthma_copd": "J4",
    "ckd": "N18",
}

# Observation categories: by LOINC code first, then by code prefix, then by unit.
MEASUREMENT_CODES = {
    "hba1c": ("4548-4", "17856-6"),
    "blood_pressure": ("55284-4", "8480-6", "8462-4"),
    "depression_screening": ("44249-1", "89204-2"),
}
SDOH_CODE_PREFIX = "718-"
CATEGORY_UNITS = {
    "lab_result": ("mg/dL", "mmol/L", "g/dL"),
    "vital_sign": ("mm[Hg]", "bpm", "kg", "cm"),
}

# Encounter class codes.
EMERGENCY = "EMER"
INPATIENT = "IMP"
AMBULATORY = "AMB"
TELEHEALTH = "VR"

# First and last hour of the business day, inclusive.
OFFICE_HOURS = (7, 17)

# Emergencies that better outpatient care would not have prevented.
UNAVOIDABLE_EMERGENCIES = ("trauma", "cardiac arrest")

# Drug classes by ingredient name. A display name matching multiple classes gets the first listed.
DRUG_CLASSES = {
    "antidiabetic": ("metformin", "insulin", "glipizide", "glimepiride", "sitagliptin"),
    "antihypertensive": (
        "lisinopril",
        "amlodipine",
        "losartan",
        "metoprolol",
        "atenolol",
        "hydrochlorothiazide",
    ),
    "statin": ("atorvastatin", "rosuvastatin", "simvastatin"),
    "antidepressant": (
        "sertraline",
        "fluoxetine",
        "escitalopram",
        "bupropion",
        "venlafaxine",
    ),
    "anticoagulant": ("warfarin", "apixaban", "rivaroxaban"),
    "opioid": ("oxycodone", "hydrocodone", "morphine", "tramadol", "fentanyl"),
}

# Drugs that the Beers criteria advise against in older adults.
HIGH_RISK_DRUGS = (
    "benzodiazepine",
    "diazepam",
    "alprazolam",
    "lorazepam",
    "diphenhydramine",
    "zolpidem",
    "amitriptyline",
)


class GapType(NamedTuple):
    """A recurring measurement (``loinc_codes``, primary first) required for certain diagnoses."""

    name: str
    categories: tuple[str, ...]
    loinc_codes: tuple[str, ...]
    description: str


# Each category and code must belong to at most one gap type.
GAP_TYPES = (
    GapType(
        name="diabetes",
        categories=("diabetes_t2", "diabetes_t1"),
        loinc_codes=MEASUREMENT_CODES["hba1c"],
        description="HbA1c not measured in past 12 months",
    ),
    GapType(
        name="hypertension",
        categories=("hypertension",),
        loinc_codes=MEASUREMENT_CODES["blood_pressure"],
        description="Blood pressure not recorded in past 12 months",
    ),
    GapType(
        name="depression_screening",
        categories=("mental_health",),
        loinc_codes=MEASUREMENT_CODES["depression_screening"],
        description="PHQ-9 depression screening not completed in 12 months",
    ),
)

# Minimum days since the last measurement for each risk tier.
RISK_TIER_DAYS = {"critical": 730, "high": 365, "medium": 180}
LOWEST_RISK_TIER = "low"

# Inclusive upper bound of each age band. Higher and unknown ages fall into the last band.
AGE_BAND_LIMITS = {"<35": 34, "35–49": 49, "50–64": 64, "65–74": 74}
LAST_AGE_BAND = "75+"
ELDERLY_AGE = 65
