-- uses: patient_spine, dedup_conditions
SELECT s.* REPLACE (
    n_identified AS n_conditions_total, n_chronic AS n_chronic_conditions,
    n_active AS n_active_conditions
)
FROM patient_spine s,
LATERAL (
    SELECT count(DISTINCT condition_id) AS n_identified,
           count(DISTINCT condition_id) FILTER (by_prefix) AS n_chronic,
           count(DISTINCT condition_id) FILTER (clinical_status = 'active') AS n_active
    FROM (
        SELECT *, EXISTS (
            FROM chronic_codes k
            WHERE k.icd10_code <> '' AND starts_with(d.icd10_code, k.icd10_code)
        ) AS by_prefix
        FROM dedup_conditions d
    ) f
    WHERE f.patient_id = s.patient_id
)
