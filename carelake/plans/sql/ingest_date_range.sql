-- uses: flattened_resources
SELECT bundle_id, entry_index, resource_type, resource_id, patient_id,
       if(resource_type = 'Patient', NULL, ({time:clinical_time})::DATE) AS clinical_date
FROM flattened_resources
WHERE coalesce(clinical_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30', true)
