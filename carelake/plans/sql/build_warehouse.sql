-- uses: stage_observations, dedup_conditions, patient_spine, care_gaps, utilization_mart, population_health
SELECT model, layer, if(layer = 'staging', 'view', 'table') AS materialization, n_rows, n_patients
FROM (
    SELECT 'stage_patients', 'staging', count(*), count(DISTINCT patient_id) FROM stage_patients
    UNION ALL
    SELECT 'stage_conditions', 'staging', count(*), count(DISTINCT patient_id) FROM stage_conditions
    UNION ALL
    SELECT 'stage_observations', 'staging', count(*), count(DISTINCT patient_id)
    FROM stage_observations
    UNION ALL
    SELECT 'stage_encounters', 'staging', count(*), count(DISTINCT patient_id) FROM stage_encounters
    UNION ALL
    SELECT 'stage_medications', 'staging', count(*), count(DISTINCT patient_id)
    FROM stage_medications
    UNION ALL
    SELECT 'dedup_conditions', 'intermediate', count(*), count(DISTINCT patient_id)
    FROM dedup_conditions
    UNION ALL
    SELECT 'patient_spine', 'intermediate', count(*), count(DISTINCT patient_id) FROM patient_spine
    UNION ALL
    SELECT 'care_gaps', 'analytics', count(*), count(DISTINCT patient_id) FROM care_gaps
    UNION ALL
    SELECT 'utilization_mart', 'analytics', count(*), count(DISTINCT patient_id)
    FROM utilization_mart
    UNION ALL
    SELECT 'population_health', 'analytics', count(*), NULL FROM population_health
) sizes(model, layer, n_rows, n_patients)
