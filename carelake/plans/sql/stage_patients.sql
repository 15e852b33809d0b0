SELECT patient_id, last_name, first_name, birth_date, (2025 - year(birth_date))::INT AS age_years,
       gender, postal_code, left(postal_code, 3) AS zip3, city, state,
       area AS urban_rural_classification,
       active, loaded AS _ingested_at
FROM (
    SELECT r.patient_id, r.active,
           nullif(trim(r.family_name, ' '), '') AS last_name,
           nullif(trim(r.given_name, ' '), '') AS first_name,
           ({time:r.birth_date})::DATE AS birth_date,
           lower(r.gender) AS gender,
           nullif(trim(r.postal_code, ' '), '') AS postal_code,
           nullif(trim(r.city, ' '), '') AS city,
           upper(nullif(trim(r.state, ' '), '')) AS state,
           CASE WHEN left(r.postal_code, 1) IN ('0', '1', '2', '3', '6', '7', '8', '9') THEN 'urban'
                WHEN left(r.postal_code, 1) IN ('4', '5') THEN 'suburban'
                ELSE 'rural' END AS area,
           {time:r._ingested_at} AS loaded
    FROM raw_patients r
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id
    ORDER BY loaded DESC, last_name, first_name, birth_date, gender, postal_code, city, state, area,
             active
)
