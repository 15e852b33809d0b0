-- uses: stage_encounters
SELECT *, coalesce(previous_end + INTERVAL 720 HOUR >= period_start, false) AS is_readmission
FROM (
    SELECT patient_id, encounter_id, period_start, period_end,
           lag(period_end) OVER (
               PARTITION BY patient_id ORDER BY period_start, encounter_id, period_end
           ) AS previous_end
    FROM stage_encounters
    WHERE class_code = 'IMP' AND is_last_12mo
)
