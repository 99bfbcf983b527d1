SELECT reading_id, site_id, counted_at, count(vehicles) OVER w AS n_so_far, avg(vehicles) OVER w AS mean_min_1,
       if(n_so_far >= 3, mean_min_1, NULL) AS mean_min_3
FROM traffic_rows WHERE counted_at IS NOT NULL
WINDOW w AS (PARTITION BY site_id ORDER BY counted_at, reading_id ROWS UNBOUNDED PRECEDING)
