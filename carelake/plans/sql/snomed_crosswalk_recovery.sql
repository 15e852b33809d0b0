-- uses: stage_conditions
WITH votes AS (
    SELECT [c ->> 'code' FOR c IN codings IF contains(upper(c ->> 'system'), 'SNOMED')][1]
               AS snomed_code,
           [c ->> 'code' FOR c IN codings
               IF upper(c ->> 'system') LIKE '%ICD-10%' OR upper(c ->> 'system') LIKE '%ICD10%'
           ][1][1:3] AS chapter,
           count(*) AS votes
    FROM (SELECT try_cast(_raw AS JSON) -> '$.code.coding[*]' AS codings FROM raw_conditions)
    GROUP BY 1, 2
), winners AS (
    SELECT snomed_code, first(chapter ORDER BY votes DESC, chapter) AS icd10_chapter,
           max(votes) AS most, sum(votes)::BIGINT AS total
    FROM votes WHERE chapter IS NOT NULL GROUP BY ALL
)
SELECT snomed_code, icd10_chapter, coalesce(most, 0) AS n_votes,
       coalesce(total, 0) AS n_votes_total,
       count(*) AS n_staged_rows, count(DISTINCT patient_id) AS n_patients
FROM stage_conditions LEFT JOIN winners USING (snomed_code)
WHERE snomed_code IS NOT NULL
GROUP BY ALL
