SELECT condition_id, patient_id, lower(clinical_status) AS clinical_status,
       lower(verification_status) AS verification_status, upper(code_system) AS code_system,
       code AS condition_code, display AS condition_display, icd AS icd10_code,
       CASE WHEN upper(code_system) LIKE '%SNOMED%' THEN code END AS snomed_code,
       onset AS onset_datetime, make_date(year(onset), month(onset), 1) AS onset_month,
       ({time:r.recorded_date})::DATE AS recorded_date, {time:r._ingested_at} AS _ingested_at,
       CASE WHEN icd IS NOT NULL THEN EXISTS (FROM chronic_codes k WHERE k.icd10_code = icd) END
           AS is_chronic_condition,
       CASE WHEN icd LIKE 'E11%' THEN 'diabetes_t2'
            WHEN icd LIKE 'E10%' THEN 'diabetes_t1'
            WHEN icd LIKE 'I10%' THEN 'hypertension'
            WHEN icd LIKE 'F3%' THEN 'mental_health'
            WHEN icd LIKE 'J4%' THEN 'asthma_copd'
            WHEN icd LIKE 'N18%' THEN 'ckd'
            ELSE 'other' END AS condition_category
FROM (
    SELECT *, {time:onset_datetime} AS onset,
           CASE WHEN upper(code_system) LIKE '%ICD-10%' OR upper(code_system) LIKE '%ICD10%'
                THEN code END AS icd
    FROM raw_conditions
    WHERE lower(clinical_status) IN
        ('active', 'recurrence', 'relapse', 'inactive', 'remission', 'resolved')
      AND lower(verification_status) NOT IN ('entered-in-error', 'refuted')
) r
