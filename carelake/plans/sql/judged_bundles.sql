SELECT bundle_id, patient_id,
       CASE WHEN query_status <> 'completed' THEN 'failed'
            WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN 'ok'
            ELSE 'unreadable' END AS outcome,
       if(outcome = 'ok', try_cast(body AS JSON) -> '$.entry[*]', []) AS entries,
       patient_id <> '' AND EXISTS (FROM patient_requests r WHERE r.patient_id = b.patient_id)
           AS is_requested
FROM fhir_bundles b
