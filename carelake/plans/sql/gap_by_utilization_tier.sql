-- uses: gaps_with_utilization
SELECT condition_type, utilization_tier, count(*) AS patient_count,
       round(avg(if(gap_flag, 1000, 0))) / 10 AS gap_rate_pct,
       round(avg(days_since_gap_obs)) AS avg_days_since_obs
FROM gaps_with_utilization
GROUP BY ALL
