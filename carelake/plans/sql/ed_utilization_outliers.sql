-- uses: utilization_mart, care_gaps
SELECT patient_id, state, ed_visits_12mo, ed_visits_zscore, preventable_ed_rate, last_ed_date,
       rank() OVER (ORDER BY ed_visits_12mo DESC) AS ed_rank,
       coalesce((
           SELECT list(condition_type ORDER BY condition_type)
           FROM care_gaps g WHERE g.patient_id = u.patient_id AND gap_flag
       ), []) AS open_gaps
FROM utilization_mart u
WHERE ed_visits_zscore > 2.5
