-- uses: gap_diagnoses, gap_measurements
SELECT snapshot_date, patient_id, condition_type, waited AS days_since_gap_obs,
       waited >= 365 AS gap_flag,
       CASE WHEN waited >= 730 THEN 'critical'
            WHEN waited >= 365 THEN 'high'
            WHEN waited >= 180 THEN 'medium'
            ELSE 'low' END AS risk_tier
FROM (
    SELECT g.*, coalesce(snapshot_date - effective_date, 9999)::INT AS waited
    FROM (
        SELECT DISTINCT day::DATE AS snapshot_date, patient_id, condition_type
        FROM gap_diagnoses,
             generate_series(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 MONTH) days(day)
        WHERE onset_date IS NULL OR onset_date <= day
    ) g
    ASOF LEFT JOIN gap_measurements m
        ON g.patient_id = m.patient_id AND g.condition_type = m.condition_type
       AND snapshot_date >= effective_date
)
