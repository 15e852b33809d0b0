-- uses: patient_spine, patient_utilization, utilization_population_stats
SELECT patient_id, age_years, gender, state, urban_rural_classification, n_chronic_conditions,
       has_diabetes_t2, has_hypertension, n_active_medications,
       coalesce(COLUMNS(['total_encounters_12mo', 'ed_visits_12mo', 'ip_admissions_12mo',
                         'ambulatory_visits_12mo', 'telehealth_visits_12mo',
                         'preventable_ed_visits_12mo', 'after_hours_visits_12mo',
                         'ip_30d_readmissions']), 0),
       avg_ip_los_hours, last_ed_date, last_ip_date,
       ed >= round(p90_ed, 6) AS is_ed_high_utilizer,
       ed >= round(p95_ed, 6) AS is_ed_super_utilizer,
       u.ip_admissions_12mo >= round(p90_ip, 6) AS is_ip_high_utilizer,
       CASE WHEN stddev_ed > 0 THEN round((ed - avg_ed) / stddev_ed, 3) ELSE 0 END
           AS ed_visits_zscore,
       CASE WHEN is_ed_super_utilizer THEN 'super_utilizer'
            WHEN is_ed_high_utilizer THEN 'high_utilizer'
            WHEN ed >= round(p75_ed, 6) THEN 'moderate_utilizer'
            WHEN ed > 0 THEN 'low_utilizer'
            ELSE 'no_ed_visits' END AS utilization_tier,
       -- Rounded half up in whole numbers, since a double may fall just short of a half.
       (2000 * u.preventable_ed_visits_12mo + ed) // (2 * nullif(ed, 0)) / 1000
           AS preventable_ed_rate
FROM patient_spine
LEFT JOIN (SELECT *, ed_visits_12mo AS ed FROM patient_utilization) u USING (patient_id),
utilization_population_stats
