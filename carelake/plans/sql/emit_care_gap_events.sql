-- uses: care_gaps
SELECT patient_id, condition_type, 'care_gap_flagged' AS event_name, 'cx_demo' AS distinct_id,
       days_since_gap_obs AS days_since_obs, gap_loinc_code AS gap_type, risk_tier,
       gap_risk_score AS ml_risk_score,
       to_json({
           patient_id: sha256(patient_id), customer_id: 'cx_demo', condition_type: condition_type,
           days_since_obs: days_since_gap_obs, gap_type: gap_loinc_code, risk_tier: risk_tier,
           ml_risk_score: gap_risk_score, _schema_version: '1.0', _tracked_at: '2025-07-01T12:00:00'
       }) AS properties
FROM care_gaps JOIN stored_scores USING (patient_id, condition_type)
WHERE gap_flag AND high_risk_flag
