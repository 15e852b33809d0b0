-- uses: stage_patients, patient_spine, care_gaps, utilization_mart, population_health
WITH counts(model, found) AS (
    SELECT 'care_gaps', MAP {
        'care_gap_id unique': count(DISTINCT care_gap_id) FILTER (copies > 1),
        'care_gap_id not_null': count(*) - count(care_gap_id),
        'patient_id not_null': count(*) - count(patient_id),
        'patient_id relationships': count(patient_id) FILTER (NOT known),
        'condition_type not_null': count(*) - count(condition_type),
        'condition_type accepted_values': count(*) FILTER (
            condition_type NOT IN ('diabetes', 'hypertension', 'depression_screening')),
        'gap_flag not_null': count(*) - count(gap_flag),
        'risk_tier accepted_values': count(*) FILTER (
            risk_tier NOT IN ('critical', 'high', 'medium', 'low')),
        'days_since_gap_obs not_null': count(*) - count(days_since_gap_obs),
        'days_since_gap_obs between': count(*) FILTER (days_since_gap_obs NOT BETWEEN 0 AND 10000)}
    FROM (
        SELECT *, count(*) OVER (PARTITION BY care_gap_id) AS copies,
               EXISTS (FROM stage_patients p WHERE p.patient_id = g.patient_id) AS known
        FROM care_gaps g
    )
    UNION ALL
    SELECT 'utilization_mart', MAP {
        'patient_id unique': count(DISTINCT patient_id) FILTER (copies > 1),
        'patient_id not_null': count(*) - count(patient_id),
        'utilization_tier accepted_values': count(*) FILTER (
            utilization_tier NOT IN
                ('super_utilizer', 'high_utilizer', 'moderate_utilizer', 'low_utilizer', 'no_ed_visits'))}
    FROM (SELECT *, count(*) OVER (PARTITION BY patient_id) AS copies FROM utilization_mart)
    UNION ALL
    SELECT 'population_health', MAP {
        'cohort_id unique': count(DISTINCT cohort_id) FILTER (copies > 1),
        'cohort_id not_null': count(*) - count(cohort_id),
        'gap_rate between': count(*) FILTER (gap_rate NOT BETWEEN 0 AND 1),
        'patient_count not_null': count(*) - count(patient_count),
        'patient_count between': count(*) FILTER (patient_count NOT BETWEEN 0 AND 100000000)}
    FROM (SELECT *, count(*) OVER (PARTITION BY cohort_id) AS copies FROM population_health)
    UNION ALL
    SELECT 'patient_spine',
    MAP {'patient_id unique': count(DISTINCT patient_id) FILTER (copies > 1)}
    FROM (SELECT patient_id, count(*) OVER (PARTITION BY patient_id) AS copies FROM patient_spine)
)
SELECT model, split_part(entry.key, ' ', 1) AS column_name,
       split_part(entry.key, ' ', 2) AS check_name, entry.value AS n_failed,
       entry.value = 0 AS passed
FROM (SELECT model, unnest(map_entries(found)) AS entry FROM counts)
