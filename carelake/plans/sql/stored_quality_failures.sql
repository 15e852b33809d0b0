-- uses: stage_patients, stage_conditions, stage_observations
-- The staging checks that are not listed hold by the way the models are defined.
SELECT 'stage_patients' AS model, 'patient_id' AS column_name, 'not_null' AS check_name,
       patient_id AS record_id, patient_id, patient_id AS failing_value
FROM stage_patients WHERE patient_id IS NULL
UNION ALL
SELECT 'stage_patients', 'birth_date', 'not_null', patient_id, patient_id, NULL
FROM stage_patients WHERE birth_date IS NULL
UNION ALL
SELECT 'stage_patients', 'gender', 'accepted_values', patient_id, patient_id, gender
FROM stage_patients WHERE gender NOT IN ('male', 'female', 'other', 'unknown')
UNION ALL
SELECT 'stage_conditions', 'condition_id', 'not_null', NULL, patient_id, NULL
FROM stage_conditions WHERE condition_id IS NULL
UNION ALL
SELECT 'stage_conditions', 'patient_id', if(patient_id IS NULL, 'not_null', 'relationships'),
       condition_id, patient_id, patient_id
FROM stage_conditions ANTI JOIN stage_patients USING (patient_id)
UNION ALL
SELECT 'stage_observations', 'observation_id', 'not_null', NULL, patient_id, NULL
FROM stage_observations WHERE observation_id IS NULL
UNION ALL
SELECT 'stage_observations', 'patient_id', 'not_null', observation_id, NULL, NULL
FROM stage_observations WHERE patient_id IS NULL
UNION ALL
SELECT 'stage_observations', 'status', 'accepted_values', observation_id, patient_id, status
FROM stage_observations
WHERE status NOT IN ('registered', 'preliminary', 'final', 'amended', 'corrected', 'unknown')
