SELECT medication_request_id, patient_id, lower(r.status) AS status, lower(r.intent) AS intent,
       nullif(trim(r.rxnorm_code, ' '), '') AS rxnorm_code,
       nullif(trim(r.medication_display, ' '), '') AS medication_display,
       written AS authored_on, written >= DATE '2024-07-01' AS is_last_12mo,
       nullif(trim(r.dosage_text, ' '), '') AS dosage_text,
       CASE WHEN drug LIKE '%metformin%' OR drug LIKE '%insulin%'
              OR drug LIKE '%glipizide%' OR drug LIKE '%glimepiride%'
              OR drug LIKE '%sitagliptin%' THEN 'antidiabetic'
            WHEN drug LIKE '%lisinopril%' OR drug LIKE '%amlodipine%'
              OR drug LIKE '%losartan%' OR drug LIKE '%metoprolol%'
              OR drug LIKE '%atenolol%' OR drug LIKE '%hydrochlorothiazide%' THEN 'antihypertensive'
            WHEN drug LIKE '%atorvastatin%' OR drug LIKE '%rosuvastatin%'
              OR drug LIKE '%simvastatin%' THEN 'statin'
            WHEN drug LIKE '%sertraline%' OR drug LIKE '%fluoxetine%'
              OR drug LIKE '%escitalopram%' OR drug LIKE '%bupropion%'
              OR drug LIKE '%venlafaxine%' THEN 'antidepressant'
            WHEN drug LIKE '%warfarin%' OR drug LIKE '%apixaban%'
              OR drug LIKE '%rivaroxaban%' THEN 'anticoagulant'
            WHEN drug LIKE '%oxycodone%' OR drug LIKE '%hydrocodone%'
              OR drug LIKE '%morphine%' OR drug LIKE '%tramadol%'
              OR drug LIKE '%fentanyl%' THEN 'opioid'
            ELSE 'other' END AS medication_class,
       drug LIKE '%benzodiazepine%' OR drug LIKE '%diazepam%'
           OR drug LIKE '%alprazolam%' OR drug LIKE '%lorazepam%'
           OR drug LIKE '%diphenhydramine%' OR drug LIKE '%zolpidem%'
           OR drug LIKE '%amitriptyline%' AS is_beers_criteria_med,
       {time:r._ingested_at} AS _ingested_at
FROM (
    SELECT *, lower(medication_display) AS drug, ({time:authored_on})::DATE AS written
    FROM raw_medication_requests
) r
WHERE lower(r.intent) IN ('order', 'original-order', 'reflex-order', 'filler-order')
  AND lower(r.status) IN ('active', 'completed', 'stopped', 'on-hold')
