-- uses: judged_bundles, explode_bundles
SELECT bundle_id, patient_id, outcome,
       count(*) FILTER (resource_type = 'Patient') AS n_patients,
       count(*) FILTER (resource_type = 'Condition') AS n_conditions,
       count(*) FILTER (resource_type = 'Observation') AS n_observations,
       count(*) FILTER (resource_type = 'Encounter') AS n_encounters,
       count(*) FILTER (resource_type = 'MedicationRequest') AS n_medication_requests,
       any_value(n_entries) - count(resource_type) AS n_ignored
FROM (SELECT *, len(entries) AS n_entries FROM judged_bundles WHERE is_requested)
LEFT JOIN explode_bundles USING (bundle_id)
GROUP BY bundle_id, patient_id, outcome
