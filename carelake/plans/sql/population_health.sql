-- uses: gaps_with_utilization
SELECT md5(to_json([region, condition_type, area])::VARCHAR) AS cohort_id, region AS state,
       condition_type, area AS urban_rural_classification, count(*) AS patient_count,
       count(*) FILTER (age_years >= 65) AS patient_count_65_plus,
       count(*) FILTER (gap_flag) AS patients_with_open_gap,
       (20000 * patients_with_open_gap + count(*)) // (2 * count(*)) / 10000 AS gap_rate,
       count(*) FILTER (risk_tier = 'critical') AS critical_gap_count,
       count(*) FILTER (risk_tier = 'high') AS high_gap_count,
       avg(days_since_gap_obs) FILTER (gap_flag) AS avg_days_since_obs_gap_patients,
       sum(ed_visits_12mo)::BIGINT AS total_ed_visits,
       avg(ed_visits_12mo) AS avg_ed_visits_per_patient,
       sum(ip_admissions_12mo)::BIGINT AS total_ip_admissions,
       sum(preventable_ed_visits_12mo)::BIGINT AS total_preventable_ed,
       (20000 * total_preventable_ed + total_ed_visits) // (2 * nullif(total_ed_visits, 0)) / 10000
           AS preventable_ed_rate,
       count(*) FILTER (is_ed_high_utilizer) AS high_utilizer_count,
       avg(n_chronic_conditions) AS avg_chronic_conditions,
       avg(n_active_medications) AS avg_active_medications
FROM gaps_with_utilization g,
     unnest([if(g.state <> 'ALL', g.state, 'UNKNOWN'), 'ALL']) regions(region),
     unnest([g.urban_rural_classification, 'ALL']) areas(area)
GROUP BY region, condition_type, area
