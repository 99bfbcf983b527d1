WITH hours AS (
    SELECT unnest(generate_series(min(counted_at)::DATE - 7, max(counted_at), INTERVAL 1 HOUR)) AS hour_start
    FROM traffic_readings
), open_hours AS (
    FROM hours WHERE isodow(hour_start) <= 5 AND hour(hour_start) BETWEEN 9 AND 16
), binned AS (
    SELECT site_id, hour_start, vehicles FROM traffic_readings ASOF JOIN open_hours ON hour_start <= counted_at
), bins AS (
    SELECT site_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM binned GROUP BY site_id
)
SELECT site_id, hour_start, count(vehicles) AS readings, avg(vehicles) AS vehicles_mean
FROM bins JOIN open_hours USING (hour_start) LEFT JOIN binned USING (site_id, hour_start) GROUP BY ALL
