-- uses: inspected_events
SELECT event_id, event_name, is_known, missing, is_known AND len(missing) = 0 AS is_valid
FROM inspected_events
