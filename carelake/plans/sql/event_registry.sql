SELECT * FROM (VALUES
    ('patient_record_retrieved', ['patient_id', 'customer_id', 'source_hie_count', 'resource_types',
                                  'total_resource_count', 'latency_ms', 'has_new_records']),
    ('care_gap_flagged', ['patient_id', 'customer_id', 'condition_type', 'days_since_obs',
                          'gap_type', 'risk_tier', 'ml_risk_score']),
    ('fhir_query_executed', ['customer_id', 'query_type', 'resource_type', 'record_count',
                             'duration_ms', 'cache_hit']),
    ('document_consolidated', ['patient_id', 'customer_id', 'source_count', 'dedup_removed',
                               'final_count', 'dedup_rate']),
    ('dashboard_viewed', ['customer_id', 'dashboard_type', 'patient_count', 'filter_applied']),
    ('warehouse_export_triggered', ['customer_id', 'export_type', 'record_count', 'destination',
                                    'duration_ms'])
) registry(event_name, required)
