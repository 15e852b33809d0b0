-- uses: stage_conditions
SELECT condition_id, patient_id, clinical_status, verification_status, code_system, condition_code,
       condition_display, icd10_code, snomed_code, icd10_code[1:3] AS icd10_chapter, onset_datetime,
       onset_month, recorded_date, is_chronic_condition, condition_category,
       count(*) OVER copies AS source_hie_count, count(*) OVER copies > 1 AS multi_hie_confirmed,
       patient_id || '|' || icd10_code[1:3] || coalesce(strftime(onset_month, '|%Y-%m'), '')
           AS dedup_key,
       _ingested_at
FROM stage_conditions
WHERE icd10_code IS NOT NULL
WINDOW copies AS (PARTITION BY patient_id, icd10_code[1:3], onset_month)
QUALIFY 1 = row_number() OVER (
    copies ORDER BY length(icd10_code) DESC, onset_datetime, recorded_date, condition_id,
        _ingested_at DESC, icd10_code, clinical_status, verification_status, code_system,
        condition_display
)
