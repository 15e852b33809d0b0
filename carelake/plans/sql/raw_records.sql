SELECT 'raw_patients' AS table_name, patient_id AS resource_id, patient_id, NULL AS status,
       _ingested_at, _raw
FROM raw_patients
UNION ALL
SELECT 'raw_conditions', condition_id, patient_id, clinical_status, _ingested_at, _raw
FROM raw_conditions
UNION ALL
SELECT 'raw_observations', observation_id, patient_id, status, _ingested_at, _raw
FROM raw_observations
UNION ALL
SELECT 'raw_encounters', encounter_id, patient_id, status, _ingested_at, _raw
FROM raw_encounters
UNION ALL
SELECT 'raw_medication_requests', medication_request_id, patient_id, status, _ingested_at, _raw
FROM raw_medication_requests
