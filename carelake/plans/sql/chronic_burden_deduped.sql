-- uses: patient_spine, dedup_conditions
SELECT patient_id, n_chronic_conditions AS n_chronic_staged, count(icd10_code) AS n_diagnoses,
       count(*) FILTER (multi_hie_confirmed) AS n_multi_confirmed,
       count(*) FILTER (is_chronic_condition) AS n_chronic_exact,
       count(*) FILTER (by_prefix) AS n_chronic_prefix,
       count(DISTINCT icd10_chapter) FILTER (by_prefix) AS n_chronic_chapters
FROM patient_spine
LEFT JOIN (
    SELECT *, EXISTS (
        FROM chronic_codes k WHERE k.icd10_code <> '' AND starts_with(d.icd10_code, k.icd10_code)
    ) AS by_prefix
    FROM dedup_conditions d
) USING (patient_id)
GROUP BY ALL
