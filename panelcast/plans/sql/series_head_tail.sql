WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY counted_at, reading_id) - 1 AS row_index,
           count(*) OVER (PARTITION BY site_id) AS n, unnest(['head', 'tail']) AS side
    FROM traffic_readings
)
SELECT site_id, side, row_index, reading_id, counted_at, vehicles
FROM numbered WHERE if(side = 'head', row_index < 5, row_index >= n - 5)
