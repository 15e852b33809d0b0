-- uses: patient_spine, raw_records
SELECT s.patient_id, last_name, age_years, state, urban_rural_classification, n_conditions_total,
       n_chronic_conditions, has_diabetes_t2, has_hypertension, n_encounters_total,
       n_ed_visits_12mo,
       days_since_last_encounter, n_unique_encounter_types, n_active_medications,
       if(was_known, if(is_touched, 'refreshed', 'kept'), 'inserted') AS change
FROM patient_spine s
JOIN (
    SELECT patient_id, bool_or(is_new) AS is_touched,
           bool_or(table_name = 'raw_patients' AND NOT is_new) AS was_known
    FROM (
        SELECT *, coalesce({time:_ingested_at} >= TIMESTAMP '2025-06-30', false) AS is_new
        FROM raw_records WHERE table_name <> 'raw_observations'
    )
    GROUP BY patient_id
) loads ON loads.patient_id IS NOT DISTINCT FROM s.patient_id
