-- uses: care_gaps, stage_encounters
SELECT g.patient_id, condition_type, gap_days, days_since_gap_obs,
       days_since_gap_obs >= gap_days AS gap_flag, risk_tier,
       last_relevant_obs_date::DATE + gap_days AS due_date, visits.*
FROM care_gaps g
JOIN (VALUES ('diabetes', 180), ('hypertension', 90), ('depression_screening', 730))
    limits(condition_type, gap_days) USING (condition_type),
LATERAL (
    SELECT count(DISTINCT encounter_id) FILTER (class_code = 'EMER') AS n_ed_visits,
           count(DISTINCT encounter_id) FILTER (class_code = 'IMP') AS n_ip_visits
    FROM stage_encounters e
    WHERE e.patient_id = g.patient_id AND encounter_date >= DATE '2025-01-01'
) visits
