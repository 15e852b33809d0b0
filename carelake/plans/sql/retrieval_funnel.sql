-- uses: record_steps
SELECT customer_id, count(*) AS n_retrieved, count(step2) AS n_consolidated,
       count(step3) AS n_flagged,
       avg(epoch_us(step2) - epoch_us(step1)) / 1e6 AS avg_seconds_to_consolidate
FROM (
    SELECT customer_id, step1,
           list_min([t FOR t IN consolidations IF t BETWEEN step1 AND step1 + INTERVAL 24 HOUR])
               AS step2,
           list_min([t FOR t IN flags IF t BETWEEN step2 AND step1 + INTERVAL 24 HOUR]) AS step3
    FROM (
        SELECT customer_id,
               min(occurred_at) FILTER (event_name = 'patient_record_retrieved') AS step1,
               list(occurred_at) FILTER (event_name = 'document_consolidated') AS consolidations,
               list(occurred_at) FILTER (event_name = 'care_gap_flagged') AS flags
        FROM record_steps
        GROUP BY customer_id, patient_id
    )
    WHERE step1 IS NOT NULL
)
GROUP BY customer_id
