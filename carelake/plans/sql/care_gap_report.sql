-- uses: gap_by_cohort, gap_by_utilization_tier, gap_by_age_band
SELECT 'by_cohort' AS analysis_type,
       * RENAME (urban_rural_classification AS segment, total_patients AS patient_count)
FROM gap_by_cohort
UNION ALL BY NAME
SELECT 'by_utilization_tier' AS analysis_type, * RENAME (utilization_tier AS segment)
FROM gap_by_utilization_tier
UNION ALL BY NAME
SELECT 'by_age_band' AS analysis_type, * RENAME (age_band AS segment)
FROM gap_by_age_band
