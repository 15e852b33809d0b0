-- uses: judged_bundles, stage_patients
WITH resources AS (
    SELECT entry ->> '$.resource.resourceType' AS resource_type,
           entry ->> '$.resource.id' AS resource_id,
           replace(coalesce(entry ->> '$.resource.subject.reference', ''), 'Patient/', '') AS subject
    FROM judged_bundles, unnest(entries) e(entry)
), judged AS (
    SELECT *, count(*) OVER (PARTITION BY resource_type, resource_id) AS copies,
           EXISTS (FROM stage_patients WHERE patient_id = subject) AS known
    FROM resources
)
SELECT resource_type, count(subject) AS n_rows,
       count(subject) - count(resource_id) AS n_null_ids,
       count(DISTINCT resource_id) FILTER (copies > 1) AS n_repeated_ids,
       count(*) FILTER (NOT known) AS n_orphan_rows,
       count(DISTINCT (subject, resource_id)) FILTER (known AND resource_id IS NOT NULL)
           AS n_spine_resources,
       count(DISTINCT subject) FILTER (known AND resource_id IS NOT NULL) AS n_spine_patients
FROM (VALUES ('Procedure'), ('Immunization'), ('AllergyIntolerance'), ('DiagnosticReport'))
    added(resource_type)
LEFT JOIN judged USING (resource_type)
GROUP BY resource_type
