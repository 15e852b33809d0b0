-- uses: raw_records
SELECT table_name, patient_id, count(*) AS n_rows, count(DISTINCT resource_id) AS n_resources
FROM raw_records ANTI JOIN raw_patients USING (patient_id)
WHERE table_name <> 'raw_patients'
GROUP BY ALL
