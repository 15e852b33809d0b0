-- uses: bundle_resources
SELECT bundle_id, entry_index, resource_id AS condition_id, subject AS patient_id,
       r ->> '$.clinicalStatus.coding[0].code' AS clinical_status,
       r ->> '$.verificationStatus.coding[0].code' AS verification_status,
       r ->> '$.code.coding[0].system' AS code_system, r ->> '$.code.coding[0].code' AS code,
       r ->> '$.code.coding[0].display' AS display,
       coalesce(nullif(r ->> 'onsetDateTime', ''), r ->> '$.onsetPeriod.start') AS onset_datetime,
       r ->> 'recordedDate' AS recorded_date, r AS _raw
FROM bundle_resources
WHERE resource_type = 'Condition'
