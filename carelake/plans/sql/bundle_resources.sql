-- uses: explode_bundles
SELECT bundle_id, entry_index, resource_type, resource_id, resource_json AS r,
       replace(coalesce(r ->> '$.subject.reference', ''), 'Patient/', '') AS subject
FROM explode_bundles
