SELECT observation_id, patient_id, taken AS effective_datetime, (place - 1)::INT AS component_index,
       if(contains(part ->> '$.code.coding[0].system', 'loinc'), part ->> '$.code.coding[0].code',
          NULL)
           AS loinc_code,
       {number:reading} AS value_quantity, part ->> '$.valueQuantity.unit' AS value_unit
FROM (
    SELECT *, part ->> '$.valueQuantity.value' AS reading, {time:effective_datetime} AS taken
    FROM raw_observations,
         unnest(try_cast(_raw AS JSON) -> '$.component[*]') WITH ORDINALITY parts(part, place)
)
WHERE taken IS NOT NULL AND lower(status) NOT IN ('entered-in-error', 'cancelled')
