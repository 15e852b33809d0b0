-- uses: gap_types, stage_observations
SELECT patient_id, condition_type, effective_datetime, effective_date
FROM stage_observations JOIN gap_types ON list_contains(codes, loinc_code)
WHERE status = 'final'
