SELECT * REPLACE (high_risk_flag::INT AS high_risk_flag),
       row_number() OVER (ORDER BY gap_risk_score DESC, patient_id, condition_type) AS position
FROM stored_scores
