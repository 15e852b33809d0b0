-- uses: stage_patients, stage_conditions, stage_encounters, stage_medications
SELECT p.* EXCLUDE (city, active, _ingested_at), c.*, e.*, m.*
FROM stage_patients p,
LATERAL (
    SELECT count(DISTINCT condition_id) AS n_conditions_total,
           count(DISTINCT condition_id) FILTER (is_chronic_condition) AS n_chronic_conditions,
           count(DISTINCT condition_id) FILTER (clinical_status = 'active') AS n_active_conditions,
           count(*) FILTER (condition_category = 'diabetes_t2') > 0 AS has_diabetes_t2,
           count(*) FILTER (condition_category = 'diabetes_t1') > 0 AS has_diabetes_t1,
           count(*) FILTER (condition_category = 'hypertension') > 0 AS has_hypertension,
           count(*) FILTER (condition_category = 'mental_health') > 0 AS has_mental_health_dx,
           count(*) FILTER (condition_category = 'ckd') > 0 AS has_ckd
    FROM stage_conditions f WHERE f.patient_id = p.patient_id
) c,
LATERAL (
    SELECT count(DISTINCT encounter_id) AS n_encounters_total,
           count(DISTINCT recent_id) AS n_encounters_12mo,
           count(DISTINCT recent_id) FILTER (class_code = 'EMER') AS n_ed_visits_12mo,
           count(DISTINCT recent_id) FILTER (class_code = 'IMP') AS n_ip_visits_12mo,
           count(DISTINCT recent_id) FILTER (class_code = 'AMB') AS n_ambulatory_visits_12mo,
           max(period_start) AS last_encounter_date,
           coalesce(DATE '2025-07-01' - max(encounter_date), 9999)::INT
               AS days_since_last_encounter,
           count(DISTINCT type_code) AS n_unique_encounter_types
    FROM (SELECT *, if(is_last_12mo, encounter_id, NULL) AS recent_id FROM stage_encounters) f
    WHERE f.patient_id = p.patient_id
) e,
LATERAL (
    SELECT count(DISTINCT medication_request_id) AS n_medications_total,
           count(DISTINCT medication_request_id) FILTER (status = 'active') AS n_active_medications
    FROM stage_medications f WHERE f.patient_id = p.patient_id
) m
