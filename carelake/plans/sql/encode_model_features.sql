-- uses: labelled_gaps
SELECT patient_id, condition_type,
       coalesce((o.age - m.age) / s.age, 0) AS age_z,
       coalesce((o.n_chronic_conditions - m.n_chronic_conditions)
                / s.n_chronic_conditions, 0) AS n_chronic_conditions_z,
       coalesce((o.n_ed_visits_12mo - m.n_ed_visits_12mo)
                / s.n_ed_visits_12mo, 0) AS n_ed_visits_12mo_z,
       coalesce((o.n_ip_visits_12mo - m.n_ip_visits_12mo)
                / s.n_ip_visits_12mo, 0) AS n_ip_visits_12mo_z,
       coalesce((o.days_since_last_encounter - m.days_since_last_encounter)
                / s.days_since_last_encounter, 0) AS days_since_last_encounter_z,
       coalesce((o.days_since_gap_obs - m.days_since_gap_obs)
                / s.days_since_gap_obs, 0) AS days_since_gap_obs_z,
       coalesce((o.n_active_medications - m.n_active_medications)
                / s.n_active_medications, 0) AS n_active_medications_z,
       coalesce((o.n_unique_providers_12mo - m.n_unique_providers_12mo)
                / s.n_unique_providers_12mo, 0) AS n_unique_providers_12mo_z,
       [(v IS NOT DISTINCT FROM gender)::INT FOR v IN genders] AS gender_onehot,
       [(v IS NOT DISTINCT FROM condition_type)::INT FOR v IN conditions] AS condition_onehot,
       [(v IS NOT DISTINCT FROM urban_rural_classification)::INT FOR v IN areas] AS area_onehot
FROM gap_outcomes o,
     (SELECT avg(COLUMNS('^(age|n_|days_)')) FROM labelled_gaps) m,
     (SELECT coalesce(nullif(stddev_pop(COLUMNS('^(age|n_|days_)')), 0), 1) FROM labelled_gaps) s,
     (SELECT coalesce(list_sort(list(DISTINCT gender)), []) AS genders,
             coalesce(list_sort(list(DISTINCT condition_type)), []) AS conditions,
             coalesce(list_sort(list(DISTINCT urban_rural_classification)), []) AS areas
      FROM labelled_gaps)
