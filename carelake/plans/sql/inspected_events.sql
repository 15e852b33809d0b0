-- uses: event_registry
SELECT *, required IS NOT NULL AS is_known,
       [name FOR name IN required IF NOT list_contains(json_keys(p), name)] AS missing,
       coalesce(p ->> 'customer_id', 'unknown') AS customer_id,
       coalesce(nullif(distinct_id, ''), customer_id) AS sender
FROM (
    SELECT DISTINCT *,
           if(json_type(try_cast(properties AS JSON)) = 'OBJECT', properties, '{}')::JSON AS p
    FROM product_events
)
LEFT JOIN event_registry USING (event_name)
