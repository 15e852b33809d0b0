-- uses: judged_bundles, explode_bundles
SELECT bundle_id, patient_id, list_sort(list_distinct(list(resource_type))) AS resource_types,
       count(resource_type) AS source_count,
       count(resource_id) - count(DISTINCT resource_type || '/' || resource_id) AS dedup_removed,
       source_count - dedup_removed AS final_count,
       (2000 * dedup_removed + source_count) // (2 * nullif(source_count, 0)) / 1000 AS dedup_rate
FROM judged_bundles LEFT JOIN explode_bundles USING (bundle_id)
WHERE outcome = 'ok'
GROUP BY bundle_id, patient_id
