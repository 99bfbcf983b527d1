WITH means AS (
    SELECT site_id, date_trunc('hour', counted_at) AS hour_start, avg(vehicles) AS observed
    FROM traffic_readings GROUP BY ALL
), hours AS (
    SELECT site_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM means GROUP BY site_id
)
SELECT site_id, hour_start, observed, count(*) OVER (PARTITION BY site_id) AS n
FROM hours ASOF JOIN means USING (site_id, hour_start)
