-- uses: bundle_resources
SELECT bundle_id, entry_index, resource_id AS medication_request_id, subject AS patient_id,
       r ->> 'status' AS status, r ->> 'intent' AS intent, chosen ->> 'code' AS rxnorm_code,
       coalesce(nullif(chosen ->> 'display', ''), r ->> '$.medicationCodeableConcept.text')
           AS medication_display,
       r ->> 'authoredOn' AS authored_on, r ->> '$.dosageInstruction[0].text' AS dosage_text,
       r AS _raw
FROM (
    SELECT *, [c FOR c IN json_extract(r, '$.medicationCodeableConcept.coding[*]')
               IF (c ->> 'system') ILIKE '%rxnorm%'][1] AS chosen
    FROM bundle_resources
    WHERE resource_type = 'MedicationRequest'
)
