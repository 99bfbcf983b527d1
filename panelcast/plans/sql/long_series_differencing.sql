WITH changes AS (
    SELECT site_id, t, unnest([0, 1, 2]) AS d, max(abs(vehicles)) OVER (PARTITION BY site_id) AS size,
           unnest([vehicles, vehicles - before, vehicles - 2 * before + earlier]) AS y
    FROM (
        SELECT *, lag(vehicles) OVER w AS before, lag(vehicles, 2) OVER w AS earlier
        FROM numbered_readings WINDOW w AS (PARTITION BY site_id ORDER BY t)
    )
), deviations AS (
    SELECT site_id, d, t, count(*) OVER whole AS n, y - avg(y) OVER whole AS e,
           max(y) OVER whole - min(y) OVER whole <= 1e-13 * size AS flat, floor(4 * (n / 100) ** 0.25)::INT AS lags_used
    FROM changes WHERE y IS NOT NULL WINDOW whole AS (PARTITION BY site_id, d)
), variances AS (
    SELECT site_id, d, sum((1 - abs(k) / (a.lags_used + 1)) * a.e * b.e / a.n) AS long_run
    FROM (SELECT *, t + k AS other FROM (SELECT *, unnest(range(-lags_used, lags_used + 1)) AS k FROM deviations)) a
    JOIN (SELECT site_id, d, t AS other, e FROM deviations) b USING (site_id, d, other)
    GROUP BY ALL
), sums AS (
    SELECT *, sum(e) OVER (PARTITION BY site_id, d ORDER BY t) AS partial_sum FROM deviations
), tests AS (
    SELECT site_id, d, n, lags_used, flat, if(flat, NULL, sum(partial_sum ** 2) / (n ** 2 * long_run)) AS statistic
    FROM sums JOIN variances USING (site_id, d) GROUP BY site_id, d, n, lags_used, flat, long_run
)
SELECT site_id, d, n, lags_used, statistic, statistic <= 0.463 AS stationary,
       d IS NOT DISTINCT FROM min(if(flat OR stationary, d, NULL)) OVER (PARTITION BY site_id) AS chosen
FROM tests
