WITH texts(table_name, column_name, text) AS (
    SELECT 'raw_patients', 'birth_date', birth_date FROM raw_patients
    UNION ALL SELECT 'raw_conditions', 'onset_datetime', onset_datetime FROM raw_conditions
    UNION ALL SELECT 'raw_conditions', 'recorded_date', recorded_date FROM raw_conditions
    UNION ALL SELECT 'raw_observations', 'effective_datetime', effective_datetime
    FROM raw_observations
    UNION ALL SELECT 'raw_encounters', 'period_start', period_start FROM raw_encounters
    UNION ALL SELECT 'raw_encounters', 'period_end', period_end FROM raw_encounters
    UNION ALL SELECT 'raw_medication_requests', 'authored_on', authored_on
    FROM raw_medication_requests
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (text IS NULL) AS n_null,
       count(text) FILTER (moment IS NULL) AS n_unreadable,
       count(moment) FILTER (NOT regexp_matches(text, '\d{4}-\d\d-\d\d')) AS n_partial,
       count(*) FILTER (moment >= TIMESTAMP '2025-07-02') AS n_future,
       min(moment) AS earliest, max(moment) AS latest
FROM (SELECT *, {time:text} AS moment FROM texts)
GROUP BY ALL
