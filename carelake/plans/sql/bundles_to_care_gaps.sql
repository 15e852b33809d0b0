-- uses: care_gaps, flatten_patients, flatten_conditions, flatten_observations
WITH diagnosed AS (
    SELECT patient_id, icd10_code FROM stage_conditions
    UNION
    SELECT patient_id, code FROM flatten_conditions
    WHERE (upper(code_system) LIKE '%ICD-10%' OR upper(code_system) LIKE '%ICD10%')
      AND lower(clinical_status) IN
          ('active', 'recurrence', 'relapse', 'inactive', 'remission', 'resolved')
      AND lower(verification_status) NOT IN ('entered-in-error', 'refuted')
), eligible AS (
    SELECT DISTINCT patient_id,
           CASE WHEN icd10_code LIKE 'E11%' OR icd10_code LIKE 'E10%' THEN 'diabetes'
                WHEN icd10_code LIKE 'I10%' THEN 'hypertension'
                WHEN icd10_code LIKE 'F3%' THEN 'depression_screening' END AS condition_type
    FROM diagnosed
    WHERE condition_type IS NOT NULL AND patient_id IN (
        SELECT patient_id FROM raw_patients UNION SELECT patient_id FROM flatten_patients)
), results AS (
    SELECT patient_id, condition_type, effective_datetime AS taken FROM gap_measurements
    UNION ALL
    SELECT patient_id, condition_type, {time:effective_datetime}
    FROM flatten_observations JOIN gap_types ON list_contains(codes, trim(loinc_code, ' '))
    WHERE lower(status) = 'final'
), updated AS (
    SELECT patient_id, condition_type, max(taken) AS measured,
           coalesce(DATE '2025-07-01' - max(taken)::DATE, 9999)::INT AS waited
    FROM eligible LEFT JOIN results USING (patient_id, condition_type)
    GROUP BY ALL
)
SELECT patient_id, condition_type, measured AS last_relevant_obs_date, waited AS days_since_gap_obs,
       waited >= 365 AS gap_flag,
       CASE WHEN waited >= 730 THEN 'critical'
            WHEN waited >= 365 THEN 'high'
            WHEN waited >= 180 THEN 'medium'
            ELSE 'low' END AS risk_tier,
       earlier.days_since_gap_obs AS previous_days,
       CASE WHEN previous_days IS NULL THEN 'new'
            WHEN earlier.gap_flag AND waited < 365 THEN 'closed'
            WHEN previous_days <> waited THEN 'remeasured'
            ELSE 'unchanged' END AS change
FROM updated LEFT JOIN care_gaps earlier USING (patient_id, condition_type)
