-- uses: gaps_with_utilization
SELECT condition_type, age_band, count(*) AS patient_count,
       round(avg(if(gap_flag, 1000, 0))) / 10 AS gap_rate_pct,
       round(avg(10 * n_chronic_conditions)) / 10 AS avg_comorbidities
FROM gaps_with_utilization
GROUP BY ALL
