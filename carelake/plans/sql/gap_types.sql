SELECT * FROM (VALUES
    ('diabetes', ['diabetes_t1', 'diabetes_t2'], ['4548-4', '17856-6'],
     'HbA1c not measured in past 12 months'),
    ('hypertension', ['hypertension'], ['55284-4', '8480-6', '8462-4'],
     'Blood pressure not recorded in past 12 months'),
    ('depression_screening', ['mental_health'], ['44249-1', '89204-2'],
     'PHQ-9 depression screening not completed in 12 months')
) t(condition_type, categories, codes, description)
