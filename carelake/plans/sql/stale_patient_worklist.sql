SELECT patient_id, last_ingested_at,
       (row_number() OVER (ORDER BY last_ingested_at NULLS FIRST, patient_id))::INT AS position
FROM (
    SELECT patient_id, max({time:_ingested_at}) AS last_ingested_at
    FROM raw_patients WHERE patient_id <> '' GROUP BY patient_id
)
WHERE coalesce(last_ingested_at < TIMESTAMP '2025-06-30 13:00:00', true)
QUALIFY position <= 5000
