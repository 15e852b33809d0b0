-- uses: stage_patients, stage_medications
SELECT patient_id, age_years, count(DISTINCT medication_request_id) AS n_active_medications,
       count(DISTINCT rxnorm_code) AS n_distinct_drugs,
       count(DISTINCT medication_request_id) FILTER (is_beers_criteria_med) AS n_high_risk,
       list_sort(list(DISTINCT medication_class)) AS medication_classes,
       n_distinct_drugs >= 5 AS is_polypharmacy
FROM stage_patients JOIN stage_medications USING (patient_id)
WHERE age_years >= 65 AND status = 'active'
GROUP BY patient_id, age_years
