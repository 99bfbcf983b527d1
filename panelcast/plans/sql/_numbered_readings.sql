SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY counted_at, reading_id) AS t,
       count(*) OVER (PARTITION BY site_id) AS n
FROM traffic_readings
