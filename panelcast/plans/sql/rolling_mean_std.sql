SELECT reading_id, site_id, counted_at,
       if(count(vehicles) OVER last_5 = 5, avg(vehicles) OVER last_5, NULL) AS mean_5,
       if(count(vehicles) OVER last_12 = 12, avg(vehicles) OVER last_12, NULL) AS mean_12,
       if(count(vehicles) OVER last_30 = 30, avg(vehicles) OVER last_30, NULL) AS mean_30,
       if(count(vehicles) OVER last_12 = 12, stddev_samp(vehicles) OVER last_12, NULL) AS std_12
FROM traffic_rows WHERE counted_at IS NOT NULL
WINDOW last_5 AS (PARTITION BY site_id ORDER BY counted_at, reading_id ROWS 4 PRECEDING),
       last_12 AS (PARTITION BY site_id ORDER BY counted_at, reading_id ROWS 11 PRECEDING),
       last_30 AS (PARTITION BY site_id ORDER BY counted_at, reading_id ROWS 29 PRECEDING)
