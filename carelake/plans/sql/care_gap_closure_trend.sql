-- uses: care_gap_monthly_snapshots, stage_patients
SELECT now.snapshot_date, now.condition_type, urban_rural_classification, count(*) AS n_eligible,
       count(*) FILTER (now.gap_flag) AS n_open,
       count(*) FILTER (now.gap_flag AND earlier.gap_flag IS NOT TRUE) AS n_opened,
       count(*) FILTER (now.gap_flag AND earlier.gap_flag) AS n_persisting,
       count(*) FILTER (NOT now.gap_flag AND earlier.gap_flag) AS n_closed,
       n_open / n_eligible AS gap_rate,
       n_closed / nullif(n_closed + n_persisting, 0) AS closure_rate
FROM care_gap_monthly_snapshots now
JOIN stage_patients p ON p.patient_id = now.patient_id
LEFT JOIN care_gap_monthly_snapshots earlier
    ON earlier.patient_id = now.patient_id AND earlier.condition_type = now.condition_type
   AND earlier.snapshot_date = now.snapshot_date - INTERVAL 1 MONTH
WHERE now.snapshot_date >= DATE '2024-08-01'
GROUP BY now.snapshot_date, now.condition_type, urban_rural_classification
