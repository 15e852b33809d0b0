-- uses: judged_bundles, explode_bundles
SELECT resource_type, resource_id, resource_json ->> '$.subject.reference' AS subject_reference,
       resource_json
FROM explode_bundles
WHERE bundle_id IN (SELECT bundle_id FROM judged_bundles WHERE is_requested)
