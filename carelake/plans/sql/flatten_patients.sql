-- uses: bundle_resources
SELECT bundle_id, entry_index, resource_id AS patient_id, r ->> '$.name[0].family' AS family_name,
       coalesce(array_to_string(r ->> '$.name[0].given[*]', ' '), '') AS given_name,
       r ->> 'birthDate' AS birth_date, r ->> 'gender' AS gender,
       r ->> '$.address[0].postalCode' AS postal_code, r ->> '$.address[0].city' AS city,
       r ->> '$.address[0].state' AS state,
       CASE coalesce(json_type(r, '$.active'), 'ABSENT')
           WHEN 'ABSENT' THEN true WHEN 'BOOLEAN' THEN (r ->> 'active') = 'true' END AS active,
       r AS _raw
FROM bundle_resources
WHERE resource_type = 'Patient'
