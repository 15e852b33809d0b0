WITH RECURSIVE signed AS (
    SELECT DISTINCT patient_id,
           [lower(trim(v, ' ')) FOR v IN [family_name, given_name, birth_date, postal_code]
            IF trim(v, ' ') <> ''] AS signature
    FROM raw_patients
    WHERE patient_id IS NOT NULL
), reach(patient_id, other) AS (
    SELECT patient_id, patient_id FROM signed
    UNION
    SELECT reach.patient_id, b.patient_id
    FROM reach
    JOIN signed a ON a.patient_id = reach.other AND len(a.signature) = 4
    JOIN signed b ON b.signature = a.signature
)
SELECT patient_id, min(other) AS master_patient_id, count(DISTINCT other) AS cluster_size
FROM reach
GROUP BY patient_id
