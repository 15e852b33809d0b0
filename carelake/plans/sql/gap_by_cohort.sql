-- uses: gaps_with_utilization
SELECT condition_type, urban_rural_classification, count(*) AS total_patients,
       count(*) FILTER (gap_flag) AS patients_with_gap,
       round(1000 * patients_with_gap / count(*)) / 10 AS gap_rate_pct,
       round(avg(days_since_gap_obs) FILTER (gap_flag)) AS avg_days_overdue,
       count(*) FILTER (risk_tier = 'critical') AS critical_gaps,
       round(avg(100 * ed_visits_12mo)) / 100 AS avg_ed_visits,
       round(avg(100 * ed_visits_12mo) FILTER (gap_flag)) / 100 AS avg_ed_visits_gap_patients,
       round(avg(100 * ed_visits_12mo) FILTER (NOT gap_flag)) / 100 AS avg_ed_visits_no_gap
FROM gaps_with_utilization
GROUP BY condition_type, urban_rural_classification
