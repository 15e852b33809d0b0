SELECT run_date,
       CASE WHEN (patient_id <> '' AND condition_type <> '') IS NOT TRUE THEN 'missing_key'
            WHEN (gap_risk_score BETWEEN 0 AND 1) IS NOT TRUE THEN 'invalid_score'
            WHEN (high_risk_flag IN (0, 1)) IS NOT TRUE THEN 'invalid_flag'
            WHEN scored_at IS NULL THEN 'missing_time' END AS reason,
       count(*) AS n_rows
FROM prediction_drops
WHERE reason IS NOT NULL
GROUP BY ALL
