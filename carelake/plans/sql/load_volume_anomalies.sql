-- uses: raw_records
WITH loads AS (
    SELECT table_name, ({time:_ingested_at})::DATE AS load_date, count(*) AS n
    FROM raw_records GROUP BY ALL
), calendar AS (
    SELECT table_name,
           unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM loads GROUP BY table_name
), weeks AS (
    SELECT table_name, load_date, coalesce(n, 0) AS n_rows, list(coalesce(n, 0)) OVER (
        PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS week
    FROM calendar LEFT JOIN loads USING (table_name, load_date)
)
SELECT table_name, load_date, n_rows,
       if(len(week) = 7, list_avg(week), NULL) AS baseline_mean,
       if(len(week) = 7, list_stddev_samp(week), NULL) AS baseline_stddev,
       coalesce(abs(n_rows - baseline_mean) > 3 * baseline_stddev + 1e-9, false) AS is_anomaly
FROM weeks
