-- uses: stage_encounters, readmissions_30d
SELECT patient_id,
       count(DISTINCT encounter_id) AS total_encounters_12mo,
       count(DISTINCT encounter_id) FILTER (class_code = 'EMER') AS ed_visits_12mo,
       count(DISTINCT encounter_id) FILTER (class_code = 'IMP') AS ip_admissions_12mo,
       count(DISTINCT encounter_id) FILTER (class_code = 'AMB') AS ambulatory_visits_12mo,
       count(DISTINCT encounter_id) FILTER (class_code = 'VR') AS telehealth_visits_12mo,
       count(DISTINCT encounter_id) FILTER (is_potentially_preventable_ed)
           AS preventable_ed_visits_12mo,
       count(DISTINCT encounter_id) FILTER (class_code = 'AMB' AND is_after_hours)
           AS after_hours_visits_12mo,
       count(DISTINCT encounter_id) FILTER (class_code = 'AMB' AND is_weekend_encounter)
           AS weekend_visits_12mo,
       avg(encounter_length_hours) FILTER (class_code = 'IMP') AS avg_ip_los_hours,
       max(encounter_length_hours) FILTER (class_code = 'IMP') AS max_ip_los_hours,
       (SELECT count(*)
          FROM readmissions_30d r WHERE r.patient_id = e.patient_id AND is_readmission)
           AS ip_30d_readmissions,
       max(encounter_date) FILTER (class_code = 'EMER') AS last_ed_date,
       max(encounter_date) FILTER (class_code = 'IMP') AS last_ip_date,
       max(encounter_date) AS last_encounter_date_12mo
FROM stage_encounters e
WHERE is_last_12mo
GROUP BY patient_id
