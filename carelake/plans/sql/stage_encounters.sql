SELECT encounter_id, patient_id, 'finished' AS status,
       upper(nullif(trim(r.class_code, ' '), '')) AS class_code,
       nullif(trim(r.class_display, ' '), '') AS class_display,
       nullif(trim(r.type_code, ' '), '') AS type_code,
       nullif(trim(r.type_display, ' '), '') AS type_display,
       began AS period_start, ended AS period_end, began::DATE AS encounter_date,
       (epoch_us(date_trunc('hour', ended)) - epoch_us(date_trunc('hour', began))) // 3600000000
           AS encounter_length_hours,
       isodow(began) > 5 AS is_weekend_encounter,
       hour(began) >= 18 OR hour(began) <= 6 AS is_after_hours,
       upper(r.class_code) = 'EMER'
           AND lower(r.type_display) NOT LIKE '%trauma%'
           AND lower(r.type_display) NOT LIKE '%cardiac arrest%'
           AS is_potentially_preventable_ed,
       began >= TIMESTAMP '2024-07-01' AS is_last_12mo,
       {time:r._ingested_at} AS _ingested_at
FROM (SELECT *, {time:period_start} AS began, {time:period_end} AS ended FROM raw_encounters) r
WHERE began IS NOT NULL AND lower(r.status) = 'finished'
