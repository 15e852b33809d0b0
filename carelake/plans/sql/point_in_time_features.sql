-- uses: gap_closure_labels, stage_patients, stage_conditions, stage_encounters, stage_medications
SELECT snapshot_date, l.patient_id, condition_type,
       (year(snapshot_date) - year(birth_date))::INT AS age,
       (SELECT count(DISTINCT condition_id)::INT FROM stage_conditions f
        WHERE f.patient_id = l.patient_id AND is_chronic_condition
          AND coalesce(onset_datetime::DATE <= snapshot_date, true)) AS n_chronic_conditions,
       emergencies AS n_ed_visits_12mo, admissions AS n_ip_visits_12mo,
       coalesce(snapshot_date - (
           SELECT max(encounter_date) FROM stage_encounters f
           WHERE f.patient_id = l.patient_id AND encounter_date <= snapshot_date
       ), 9999)::INT AS days_since_last_encounter,
       days_since_gap_obs,
       (SELECT count(DISTINCT medication_request_id)::INT FROM stage_medications f
        WHERE f.patient_id = l.patient_id AND status = 'active'
          AND coalesce(authored_on <= snapshot_date, true)) AS n_active_medications,
       providers AS n_unique_providers_12mo, gender, urban_rural_classification, gap_closed_30d
FROM gap_closure_labels l JOIN stage_patients p ON p.patient_id = l.patient_id,
LATERAL (
    SELECT (count(DISTINCT encounter_id) FILTER (class_code = 'EMER'))::INT AS emergencies,
           (count(DISTINCT encounter_id) FILTER (class_code = 'IMP'))::INT AS admissions,
           count(DISTINCT type_code)::INT AS providers
    FROM stage_encounters f
    WHERE f.patient_id = l.patient_id
      AND encounter_date BETWEEN snapshot_date - INTERVAL 12 MONTH AND snapshot_date
)
