-- uses: labelled_gaps
SELECT condition_type, gap_closed_30d AS closed, gap_risk_score AS score
FROM labelled_gaps JOIN stored_scores USING (patient_id, condition_type)
WHERE gap_risk_score BETWEEN 0 AND 1
