-- uses: judged_bundles
SELECT bundle_id, (place - 1)::INT AS entry_index,
       entry ->> '$.resource.resourceType' AS resource_type,
       entry ->> '$.resource.id' AS resource_id, entry -> '$.resource' AS resource_json
FROM judged_bundles, unnest(entries) WITH ORDINALITY e(entry, place)
WHERE resource_type IN ('Patient', 'Condition', 'Observation', 'Encounter', 'MedicationRequest')
