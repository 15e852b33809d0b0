-- uses: inspected_events, track_events_strict
WITH resent AS (
    SELECT n_events - n_unknown - n_incomplete AS n_valid
    FROM track_events_strict WHERE NOT accepted AND n_valid > 0
)
SELECT 1 AS attempt, count(*) FILTER (NOT accepted) > 0 AS failed,
       min(b.first_bad_event_id) AS first_bad_event_id,
       (SELECT CASE WHEN is_known THEN missing END FROM inspected_events
        WHERE NOT is_known OR len(missing) > 0 ORDER BY event_id LIMIT 1) AS first_bad_missing,
       coalesce(sum(b.n_events), 0)::BIGINT AS n_events, count(*) AS n_batches,
       count(*) FILTER (NOT accepted) AS n_refused_batches,
       coalesce(sum(n_written), 0)::BIGINT AS n_stored
FROM track_events_strict b
UNION ALL
SELECT 2, false, NULL, NULL, coalesce(sum(n_valid), 0)::BIGINT, count(*), 0,
       (SELECT count(*) FROM inspected_events WHERE is_known AND len(missing) = 0)
FROM resent
