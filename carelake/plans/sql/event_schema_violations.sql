-- uses: event_registry, inspected_events
SELECT event_name, property, count(event_id) AS n_events,
       count(*) FILTER (list_contains(missing, property)) AS n_missing,
       count(*) FILTER (json_type(p, '$.' || property) = 'NULL') AS n_null,
       n_missing / nullif(n_events, 0) AS missing_rate,
       max(occurred_at) FILTER (list_contains(missing, property)) AS last_missing_at
FROM (SELECT event_name, unnest(required) AS property FROM event_registry)
LEFT JOIN inspected_events USING (event_name)
GROUP BY event_name, property
