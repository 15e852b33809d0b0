-- uses: utilization_mart
SELECT coalesce(region, 'ALL') AS state, coalesce(area, 'ALL') AS urban_rural_classification,
       count(*) AS n_patients, sum(ed_visits_12mo)::BIGINT AS ed_visits,
       sum(ip_admissions_12mo)::BIGINT AS ip_admissions,
       sum(ip_30d_readmissions)::BIGINT AS readmissions,
       count(*) FILTER (is_ed_super_utilizer) AS n_super_utilizers,
       1000 * ed_visits / n_patients AS ed_per_1000,
       readmissions / nullif(ip_admissions, 0) AS readmission_rate
FROM (
    SELECT *, if(state <> 'ALL', state, 'UNKNOWN') AS region, urban_rural_classification AS area
    FROM utilization_mart
)
GROUP BY ROLLUP (region, area)
HAVING count(*) > 0
