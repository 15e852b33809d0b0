-- uses: gaps_with_utilization
SELECT grouping(condition_type, state, urban_rural_classification, gender, age_band)::INT
           AS slice_mask,
       condition_type, state, urban_rural_classification, gender, age_band,
       count(*) AS n_gap_rows, count(*) FILTER (gap_flag) AS n_open_gaps,
       count(DISTINCT patient_id) AS n_patients,
       count(DISTINCT patient_id) FILTER (gap_flag) AS n_patients_with_gap,
       n_open_gaps / n_gap_rows AS gap_rate
FROM gaps_with_utilization
GROUP BY CUBE (condition_type, state, urban_rural_classification, gender, age_band)
HAVING count(*) > 0
