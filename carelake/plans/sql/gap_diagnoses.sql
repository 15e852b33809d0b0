-- uses: gap_types, stage_conditions, stage_patients
SELECT patient_id, condition_type, onset_datetime::DATE AS onset_date
FROM stage_conditions JOIN gap_types ON list_contains(categories, condition_category)
WHERE patient_id IN (SELECT patient_id FROM stage_patients)
