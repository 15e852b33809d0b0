SELECT encounter_id, patient_id, status, period_start,
       if(period_start IS NULL, 'missing', 'unreadable') AS reason
FROM raw_encounters
WHERE lower(status) = 'finished' AND {time:period_start} IS NULL
