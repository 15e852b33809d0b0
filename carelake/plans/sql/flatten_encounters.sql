-- uses: bundle_resources
SELECT bundle_id, entry_index, resource_id AS encounter_id, subject AS patient_id,
       r ->> 'status' AS status, r ->> '$.class.code' AS class_code,
       r ->> '$.class.display' AS class_display, r ->> '$.type[0].coding[0].code' AS type_code,
       r ->> '$.type[0].coding[0].display' AS type_display, r ->> '$.period.start' AS period_start,
       r ->> '$.period.end' AS period_end, r AS _raw
FROM bundle_resources
WHERE resource_type = 'Encounter'
