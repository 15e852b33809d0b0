-- uses: bundle_resources
SELECT bundle_id, entry_index, resource_id AS observation_id, subject AS patient_id,
       r ->> 'status' AS status,
       if(contains(r ->> '$.code.coding[0].system', 'loinc'), r ->> '$.code.coding[0].code', NULL)
           AS loinc_code,
       r ->> '$.code.coding[0].display' AS display, r ->> 'effectiveDateTime' AS effective_datetime,
       r ->> '$.valueQuantity.value' AS value_quantity, r ->> '$.valueQuantity.unit' AS value_unit,
       r ->> '$.valueCodeableConcept.coding[0].code' AS value_code,
       r ->> '$.valueCodeableConcept.coding[0].display' AS value_display,
       r ->> '$.interpretation[0].coding[0].code' AS interpretation, r AS _raw
FROM bundle_resources
WHERE resource_type = 'Observation'
