-- uses: stored_quality_failures
SELECT model, column_name, check_name, count(f.model) AS n_failed, count(f.model) = 0 AS passed
FROM (
    SELECT model, column_name, unnest(checks) AS check_name
    FROM (VALUES
        ('stage_patients', 'patient_id', ['unique', 'not_null']),
        ('stage_patients', 'birth_date', ['not_null']),
        ('stage_patients', 'gender', ['accepted_values']),
        ('stage_patients', 'urban_rural_classification', ['accepted_values']),
        ('stage_conditions', 'condition_id', ['not_null']),
        ('stage_conditions', 'patient_id', ['not_null', 'relationships']),
        ('stage_conditions', 'clinical_status', ['not_null', 'accepted_values']),
        ('stage_conditions', 'condition_category', ['accepted_values']),
        ('stage_observations', 'observation_id', ['not_null']),
        ('stage_observations', 'patient_id', ['not_null']),
        ('stage_observations', 'status', ['accepted_values']),
        ('stage_encounters', 'period_start', ['finished_has_start'])
    ) declared(model, column_name, checks)
)
LEFT JOIN stored_quality_failures f USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
