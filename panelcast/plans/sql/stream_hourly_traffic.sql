SELECT site_id, date_trunc('hour', counted_at) AS hour_start, count(*) AS readings, sum(vehicles) AS vehicles_sum,
       avg(vehicles) AS vehicles_mean, max(vehicles) AS vehicles_max
FROM traffic_readings GROUP BY ALL
