-- uses: inspected_events
SELECT event_id, event_name, sender AS distinct_id, len(missing)::INT AS n_missing,
       '1.0' AS _schema_version, TIMESTAMP '2025-07-01 12:00:00' AS _tracked_at,
       json_merge_patch(p, '{"_schema_version": "1.0", "_tracked_at": "2025-07-01T12:00:00"}')
           AS properties
FROM inspected_events
WHERE is_known
