-- uses: care_gaps, utilization_mart, gap_measurements
WITH measured AS (
    SELECT DISTINCT patient_id, condition_type, effective_date AS day
    FROM gap_measurements JOIN care_gaps USING (patient_id, condition_type)
    WHERE effective_date <= DATE '2025-07-01'
), spells AS (
    SELECT m.condition_type, utilization_tier, n.day IS NOT NULL AS closed,
           (coalesce(n.day, DATE '2025-07-01') - (m.day + 365))::INT AS days_open
    FROM measured m
    ASOF LEFT JOIN measured n
        ON m.patient_id = n.patient_id AND m.condition_type = n.condition_type AND m.day < n.day
    JOIN utilization_mart u ON u.patient_id = m.patient_id
    WHERE days_open > 0 OR days_open = 0 AND NOT closed
), lengths AS (
    SELECT condition_type, utilization_tier, l.days_open, count(*) AS n_at_risk,
           count(*) FILTER (s.days_open = l.days_open AND closed) AS n_closed,
           count(*) FILTER (s.days_open = l.days_open AND NOT closed) AS n_censored
    FROM (SELECT DISTINCT condition_type, utilization_tier, days_open FROM spells) l
    JOIN spells s USING (condition_type, utilization_tier)
    WHERE s.days_open >= l.days_open
    GROUP BY ALL
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (
    PARTITION BY condition_type, utilization_tier ORDER BY days_open
) AS share_still_open
FROM lengths
