-- uses: raw_records
SELECT table_name, resource_id, patient_id, status, ingested_at,
       if(resource_id IS NULL, 1, count(*) OVER versions) AS n_versions
FROM (SELECT *, {time:_ingested_at} AS ingested_at FROM raw_records)
WHERE table_name <> 'raw_patients'
WINDOW versions AS (PARTITION BY table_name, patient_id, resource_id)
QUALIFY resource_id IS NULL OR row_number() OVER (versions ORDER BY ingested_at DESC, _raw) = 1
