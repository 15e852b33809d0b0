-- uses: raw_records
SELECT table_name, resource_id, count(*) AS n_rows, count(DISTINCT _ingested_at) AS n_loads,
       count(DISTINCT _raw) AS n_contents, n_contents > 1 AS is_revised
FROM raw_records
WHERE resource_id IS NOT NULL
GROUP BY table_name, resource_id
HAVING count(*) > 1
