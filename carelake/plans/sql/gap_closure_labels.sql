-- uses: care_gap_monthly_snapshots, gap_measurements
SELECT snapshot_date, s.patient_id, s.condition_type, days_since_gap_obs, gap_flag,
       min(effective_date) AS closed_on, (count(effective_date) > 0)::INT AS gap_closed_30d
FROM care_gap_monthly_snapshots s
LEFT JOIN gap_measurements m
    ON m.patient_id = s.patient_id AND m.condition_type = s.condition_type
   AND effective_date > snapshot_date AND effective_date <= snapshot_date + 30
WHERE days_since_gap_obs >= 30 AND snapshot_date <= DATE '2025-06-01'
GROUP BY ALL
