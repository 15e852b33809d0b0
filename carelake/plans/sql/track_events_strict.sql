-- uses: inspected_events
SELECT sender AS distinct_id, date_trunc('hour', received_at) AS batch_hour, count(*) AS n_events,
       count(*) FILTER (NOT is_known) AS n_unknown,
       count(*) FILTER (len(missing) > 0) AS n_incomplete,
       n_unknown + n_incomplete = 0 AS accepted,
       min(event_id) FILTER (NOT is_known OR len(missing) > 0) AS first_bad_event_id,
       if(accepted, n_events, 0) AS n_written
FROM inspected_events
GROUP BY 1, 2
