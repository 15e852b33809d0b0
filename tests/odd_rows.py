"""Edge-case rows to append to the sample tables. All people, IDs and malformed text are synthetic.

Values are sampled from small pools, so ties, duplicate keys and boundary cases are frequent. The
data is skewed: one patient ID accounts for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from carelake.operators.events import EVENT_REGISTRY
from carelake.sources.schemas import RAW_TABLES, SCHEMAS
from carelake.sources.tables import table_path

PATIENT_IDS = ["hot"] * 11 + ["", " ", "HOT", "é", "😀", "～", "a|b"]
PATIENT_IDS += [f"odd{i}" for i in range(15)]
RESOURCE_IDS = [None, "", *(f"r{i}" for i in range(25))]
TIME_STRINGS = [
    None,
    "",
    "yesterday",
    "2025-02-30",
    "2025-03-01T24:00:00",
    "2025-3-1",
    "0000",
    "2025-01-01Z",
    "2025",
    "2024-07",
    "2024-06-30T23:59:59.9999999Z",
    "2024-07-01",
    " 2024-07-02 06:59:59\t",
    "2023-07-02",
    "2023-07-03",
    "2025-01-02",
    "2025-01-03",
    "2025-03-09T02:30:00-05:00",
    "2025-04-01T08:00:00",
    "2025-05-01T08:00:00",
    "2025-05-01T08:00:01",
    "2025-05-31T18:00:00+14:00",
    "2025-06-01",
    "2025-07-01T23:00:00",
    "2025-07-02",
    "0001-01-01",
    "1582-10-10",
]
LOAD_TIME_STRINGS = [
    None,
    "soon",
    "2025-06-29T23:59:59.999999",
    "2025-06-30",
    "2025-06-30T13:00:00",
    "2025-06-30T12:59:59",
    "2025-06-30T13:00:00Z",
]
TEXTS = [None, "", "  ", "Ann", " ann ", "Åsa", 'say "when",\nplease']
CONDITION_TYPES = ["diabetes", "hypertension", "depression_screening"]
SCORES = [None, 0.0, 0.25, 0.65, 0.6499999, 1.0, 1.5, -0.1]
TIMESTAMPS = [None, datetime(2025, 3, 9, 2, 30), datetime(2025, 7, 1, 9, 0, 0, 1)]

RAW_VALUES = {
    "raw_patients": {
        "patient_id": [None, *PATIENT_IDS],
        "family_name": ["Doe", "DOE ", "Öz", "öz", None],
        "given_name": ["Ann", " ann", ""],
        "birth_date": ["1960-12-31", "1960-12-31", "1961", "2030-01", "n/a", None],
        "gender": [None, "", "Male", "female", " male", "X"],
        "postal_code": [None, "", "48201", " 48201", "K1A", "9", "٤٥"],
        "state": [None, " ", "all", "ny", "NY ", "UNKNOWN"],
        "active": [None, True, False],
    },
    "raw_conditions": {
        "clinical_status": ["active", "Active", "RESOLVED", "relapse", " active", None],
        "verification_status": [
            "confirmed",
            "confirmed",
            "",
            " refuted",
            "Refuted",
            None,
        ],
        "code_system": [
            "icd-10",
            "ICD10CM",
            "snomed",
            "snomed to icd-10",
            "local",
            None,
        ],
        "code": [
            "E11",
            "E11.9",
            "E11.65",
            "E10",
            "e11",
            " I10",
            "I10",
            "F3",
            "F32.1",
            "",
            None,
        ],
    },
    "raw_observations": {
        "status": ["final", "final", "FINAL", "final ", "amended", "Cancelled", None],
        "loinc_code": [
            "4548-4",
            " 17856-6 ",
            "8480-6",
            "44249-1",
            "718-7",
            "1-1",
            " ",
            None,
        ],
        "value_quantity": [
            "7.40",
            " -1e3 ",
            ".5",
            "5.",
            "NaN",
            "1e999",
            "1d",
            "0x10",
            "7,4",
            None,
        ],
        "value_unit": ["mg/dL", " kg", "kg", "", None],
    },
    "raw_encounters": {
        "status": ["finished", "finished", "Finished", " finished", "planned", None],
        "class_code": ["IMP", "IMP", " imp", "EMER", "emer ", "AMB", "VR", "", None],
        "type_display": [None, "", "TRAUMA bay", "Cardiac Arrest", "cough"],
    },
    "raw_medication_requests": {
        "status": ["active", "ACTIVE", "on-hold", "draft", None],
        "intent": ["order", "Filler-Order", "order ", None],
        "medication_display": [
            None,
            " ",
            "Tramadol / METFORMIN",
            "Diazepam",
            "nystatin",
        ],
    },
}

_OBSERVATION = {
    "resourceType": "Observation",
    "id": "r1",
    "status": "final",
    "subject": {"reference": "Patient/Patient/odd3"},
    "code": {
        "coding": [{"system": "loinc", "code": "8480-6", "display": "Blutdruck ü\n"}]
    },
    "effectiveDateTime": "2025-06-30",
    "valueQuantity": None,
}
_RESOURCES = [
    _OBSERVATION,
    {**_OBSERVATION, "code": [], "interpretation": {"coding": []}, "subject": "odd3"},
    {
        "resourceType": "Patient",
        "id": "odd3",
        "name": [],
        "address": {"city": "x"},
        "active": None,
    },
    {
        "resourceType": "Patient",
        "name": [{"given": ["A", "B"]}],
        "contained": [_OBSERVATION],
    },
    {
        "resourceType": "Condition",
        "onsetDateTime": "",
        "onsetPeriod": {"start": "2024"},
    },
    {
        "resourceType": "Encounter",
        "class": [{"code": "IMP"}],
        "type": [7],
        "period": "2025",
    },
    {
        "resourceType": "MedicationRequest",
        "medicationCodeableConcept": {"coding": [None, 3, {}]},
    },
    {"resourceType": "patient"},
    json.dumps(_OBSERVATION),
]
_ENTRIES = [
    *({"resource": resource} for resource in _RESOURCES),
    {},
    {"resource": []},
    None,
    7,
    [],
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    "7",
    '{"a": 1} x',
    "{}{}",
    "{'a': 1}",
    '{"a": tru}',
    '{"a":',
]


def _draw(rng: random.Random, pools: dict[str, list], num_rows: int) -> list[dict]:
    return [
        {name: rng.choice(pool) for name, pool in pools.items()}
        for _ in range(num_rows)
    ]


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::7] + rows[:1] * 20


def _generate_raw_rows(rng: random.Random) -> dict[str, list[dict]]:
    tables = {}
    for table in RAW_TABLES:
        pools = dict.fromkeys(table.columns, TEXTS) | dict.fromkeys(
            table.time_columns, TIME_STRINGS
        )
        pools |= {table.id_column: RESOURCE_IDS, "patient_id": [*PATIENT_IDS, "nobody"]}
        pools |= RAW_VALUES[table.name] | {"_ingested_at": LOAD_TIME_STRINGS}
        rows = _draw(rng, pools, 120 if table.status_column is None else 900)
        for row in rows:
            row["_raw"] = json.dumps(row)[: rng.choice([None, None, -1])]
        tables[table.name] = _with_duplicates(rows)
    return tables


def _generate_bundles(rng: random.Random) -> list[dict]:
    bodies = [*MALFORMED_JSON, "{}", '{"entry": "none"}', '{"entry": {"resource": {}}}']
    for indent in (None, 1) * 15:
        entries = rng.choices(_ENTRIES, k=rng.randrange(6))
        bodies.append(json.dumps({"entry": entries}, indent=indent))
    return [
        {
            "bundle_id": 10**9 + i,
            "patient_id": rng.choice(PATIENT_IDS),
            "query_status": rng.choice(["completed"] * 9 + ["Completed"]),
            "fetched_at": datetime(2025, 7, 1, 7),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    values = [None, True, "true", 7, "12", 2.5, "", {"customer_id": "inner"}]
    delays = [0, 0.0005, 1, 599.9995, 600, 600.001, 3600, 86_400, 86_400.001]
    rows = []
    for i in range(500):
        name = rng.choice([*EVENT_REGISTRY, *EVENT_REGISTRY, "Dashboard_Viewed", None])
        keys = [
            *EVENT_REGISTRY.get(name, ()),
            rng.choice(["extra", "_schema_version", "Customer_ID"]),
        ]
        properties = {key: rng.choice(values) for key in keys if rng.random() < 0.9}
        for key in properties.keys() & {"customer_id", "patient_id"}:
            properties[key] = ["hot", "hot", "hot", "", 7, None][
                (i // 3 + len(key)) % 6
            ]
        occurred_at = datetime(2025, 3, 9, 1, 55) + timedelta(
            seconds=rng.choice(delays)
        )
        rows.append(
            {
                "event_id": 10**9 + i,
                "event_name": name,
                "distinct_id": rng.choice([None, "", " ", "someone"]),
                "properties": rng.choice(
                    [f" {json.dumps(properties)}\n"] * 60 + MALFORMED_JSON
                ),
                "occurred_at": occurred_at,
                "received_at": occurred_at + timedelta(seconds=rng.choice(delays)),
            }
        )
    return _with_duplicates(rows)


def _generate_keyed_rows(rng: random.Random, pools: dict[str, list]) -> list[dict]:
    keys = [
        (patient_id, condition)
        for patient_id in sorted(set(PATIENT_IDS))
        for condition in CONDITION_TYPES
    ]
    return [
        {"patient_id": patient_id, "condition_type": condition, **row}
        for (patient_id, condition), row in zip(keys, _draw(rng, pools, len(keys)))
    ]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    prediction_pools = {
        "patient_id": [None, *PATIENT_IDS],
        "condition_type": [*CONDITION_TYPES, "", " diabetes"],
        "gap_risk_score": SCORES,
        "high_risk_flag": [0, 1, 0, 1, 2, None],
        "scored_at": TIMESTAMPS,
        "run_date": [date(2025, 6, 25), date(2025, 7, 1)],
    }
    outcome_pools = {
        "age": [None, -1, 70],
        "days_since_gap_obs": [None, 29, 30, 400, 9999],
        "gender": TEXTS,
        "gap_closed_30d": [0, 1, 0, 1, 2, None],
    }
    score_pools = {
        "gap_risk_score": SCORES,
        "high_risk_flag": [True, False, None],
        "scored_at": TIMESTAMPS,
    }
    code_pools = {
        "icd10_code": ["", "E11", "E11.6", "F", "TOO-LONG-CODE"],
        "condition_name": TEXTS,
    }
    return {
        **_generate_raw_rows(rng),
        "fhir_bundles": _generate_bundles(rng),
        "patient_requests": _draw(rng, {"patient_id": [None, *PATIENT_IDS]}, 60),
        "chronic_codes": _draw(rng, code_pools, 12),
        "gap_outcomes": _generate_keyed_rows(rng, outcome_pools),
        "stored_scores": _generate_keyed_rows(rng, score_pools),
        "prediction_drops": _with_duplicates(_draw(rng, prediction_pools, 800)),
        "product_events": _generate_events(rng),
        "clinic_encounters": [],
    }


def write_tables_with_edge_cases(
    source_dir: str, target_dir: str, seed: int = 1
) -> None:
    edge_cases = generate_edge_case_rows(seed)
    for name in SCHEMAS:
        sample = pq.read_table(table_path(source_dir, name))
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_cases[name], sample.schema)]
        )
        pq.write_table(combined, table_path(target_dir, name))
