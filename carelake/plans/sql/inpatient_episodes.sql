-- uses: stage_encounters
WITH stays AS (
    SELECT patient_id, encounter_id, min(period_start) AS began,
           greatest(max(period_end), min(period_start)) AS ended
    FROM stage_encounters
    WHERE class_code = 'IMP' AND encounter_id IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, coalesce(began > INTERVAL 720 HOUR + max(ended) OVER (
        PARTITION BY patient_id ORDER BY began, encounter_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM stays
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY began, encounter_id) AS episode
    FROM marked
)
SELECT patient_id, episode::INT AS episode_number,
       min(encounter_id) FILTER (opens) AS index_encounter_id, min(began) AS episode_start,
       max(ended) AS episode_end, count(*) AS n_stays
FROM numbered
GROUP BY patient_id, episode
