-- uses: inspected_events
SELECT event_id, event_name, customer_id, p ->> 'patient_id' AS patient_id, occurred_at
FROM inspected_events
WHERE (p ->> 'customer_id') IS NOT NULL AND patient_id IS NOT NULL
