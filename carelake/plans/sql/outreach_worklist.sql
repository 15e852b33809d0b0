-- uses: gaps_with_utilization
SELECT patient_id, condition_type, state, risk_tier, days_since_gap_obs, ed_visits_12mo,
       utilization_tier, gap_risk_score, high_risk_flag,
       row_number() OVER (
           PARTITION BY state
           ORDER BY risk_tier = 'high', gap_risk_score DESC, ed_visits_12mo DESC, patient_id,
                    condition_type
       ) AS queue_position
FROM gaps_with_utilization LEFT JOIN stored_scores USING (patient_id, condition_type)
WHERE gap_flag
