-- uses: patient_utilization
SELECT count(*) AS n_patients,
       quantile_cont(ed, 0.5) AS p50_ed, quantile_cont(ed, 0.75) AS p75_ed,
       quantile_cont(ed, 0.9) AS p90_ed, quantile_cont(ed, 0.95) AS p95_ed,
       quantile_cont(ip, 0.5) AS p50_ip, quantile_cont(ip, 0.9) AS p90_ip,
       avg(ed) AS avg_ed, stddev_samp(ed) AS stddev_ed
FROM (SELECT ed_visits_12mo AS ed, ip_admissions_12mo AS ip FROM patient_utilization)
