-- uses: flatten_patients, flatten_conditions, flatten_observations, flatten_encounters, flatten_medication_requests
SELECT bundle_id, entry_index, 'Patient' AS resource_type, 'raw_patients' AS table_name,
       patient_id AS resource_id, patient_id, birth_date AS clinical_time
FROM flatten_patients
UNION ALL
SELECT bundle_id, entry_index, 'Condition', 'raw_conditions', condition_id, patient_id,
       onset_datetime
FROM flatten_conditions
UNION ALL
SELECT bundle_id, entry_index, 'Observation', 'raw_observations', observation_id, patient_id,
       effective_datetime
FROM flatten_observations
UNION ALL
SELECT bundle_id, entry_index, 'Encounter', 'raw_encounters', encounter_id, patient_id, period_start
FROM flatten_encounters
UNION ALL
SELECT bundle_id, entry_index, 'MedicationRequest', 'raw_medication_requests',
       medication_request_id, patient_id, authored_on
FROM flatten_medication_requests
