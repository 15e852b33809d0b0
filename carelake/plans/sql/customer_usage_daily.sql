-- uses: inspected_events
SELECT customer_id, occurred_at::DATE AS event_date, count(*) AS n_events,
       count(*) FILTER (event_name = 'patient_record_retrieved') AS n_retrievals,
       count(DISTINCT p ->> 'patient_id') FILTER (event_name = 'patient_record_retrieved')
           AS n_patients_retrieved,
       count(*) FILTER (event_name = 'fhir_query_executed') AS n_queries,
       count(*) FILTER (event_name = 'fhir_query_executed' AND (p -> 'cache_hit')::VARCHAR = 'true')
           AS n_cache_hits,
       count(*) FILTER (event_name = 'care_gap_flagged') AS n_gaps_flagged,
       count(*) FILTER (event_name = 'dashboard_viewed') AS n_dashboard_views,
       coalesce(sum(try_cast(p ->> 'record_count' AS BIGINT)) FILTER (
           event_name = 'warehouse_export_triggered'
           AND (p ->> 'record_count') SIMILAR TO '\s*[+-]?\d+\s*'
       ), 0)::BIGINT AS records_exported
FROM inspected_events
WHERE is_known
GROUP BY 1, 2
