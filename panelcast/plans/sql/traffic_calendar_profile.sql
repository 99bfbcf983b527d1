WITH units AS (
    SELECT site_id, vehicles, unnest(['year', 'month', 'day', 'hour', 'weekday', 'weekend']) AS calendar_unit,
           unnest([year(t), if(year(t) = 2013, month(t), NULL), day(t), hour(t), isodow(t) - 1, (isodow(t) > 5)::INT])
               AS unit_value
    FROM (SELECT *, counted_at AS t FROM traffic_readings)
)
SELECT site_id, calendar_unit, unit_value::INT AS unit_value, count(*) AS readings, avg(vehicles) AS mean_vehicles
FROM units WHERE unit_value IS NOT NULL GROUP BY ALL
