WITH binned AS (
    SELECT site_id, vehicles, unnest(['H', 'D', 'W', 'M']) AS freq,
           unnest([INTERVAL 1 HOUR, INTERVAL 1 DAY, INTERVAL 7 DAY, INTERVAL 1 MONTH]) AS width,
           date_trunc(unnest(['hour', 'day', 'week', 'month']), counted_at) AS opens
    FROM traffic_readings
), bins AS (
    SELECT site_id, freq, width, unnest(generate_series(min(opens), max(opens), width)) AS opens
    FROM binned GROUP BY site_id, freq, width
)
SELECT site_id, freq, if(freq IN ('W', 'M'), opens + width - INTERVAL 1 DAY, opens) AS bin_label,
       count(vehicles) AS readings, coalesce(avg(vehicles), 0) AS mean_vehicles
FROM bins LEFT JOIN binned USING (site_id, freq, width, opens) GROUP BY ALL
