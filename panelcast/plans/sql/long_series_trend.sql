-- Row t of the trend's five-band system is (e, d, a, b, c). One pass eliminates forwards and smooths; one solves back.
WITH RECURSIVE weighted AS (
    SELECT *, lead(vehicles) OVER (PARTITION BY site_id ORDER BY t) - vehicles AS step,
           CASE WHEN n >= 180 THEN 129600 WHEN n > 120 THEN 14400 WHEN n > 30 THEN 1600 WHEN n > 14 THEN 100
                ELSE 6.25 END::DOUBLE AS weight
    FROM numbered_readings WHERE n >= 3
), bands AS MATERIALIZED (
    SELECT site_id, t, vehicles AS y, step, if(t > 2, weight, 0) AS e, if(t > 1 AND t < n, weight, 0) AS middle,
           if(t < n - 1, weight, 0) AS c, -2 * (e + middle) AS d, 1 + e + 4 * middle + c AS a, -2 * (middle + c) AS b
    FROM weighted
), forward(site_id, t, u, v, z, u2, v2, z2, fitted, level, slope) AS (
    SELECT site_id, t - 1, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0, 0e0, y, step FROM bands WHERE t = 1
    UNION ALL
    SELECT site_id, t, (b - k * v) / mu, c / mu, (y - e * z2 - k * z) / mu, u, v, z,
           level + slope, next_level, 0.1 * (next_level - level) + 0.9 * slope
    FROM (
        SELECT r.*, f.* EXCLUDE (site_id, t), d - e * u2 AS k, a - e * v2 - k * u AS mu,
               0.7 * y + 0.3 * (level + slope) AS next_level
        FROM forward f JOIN bands r ON r.site_id = f.site_id AND r.t = f.t + 1
    )
), backward(site_id, t, trend, next_trend) AS (
    SELECT site_id, n + 1, 0e0, 0e0 FROM weighted WHERE t = 1
    UNION ALL
    SELECT f.site_id, f.t, z - u * trend - v * next_trend, trend
    FROM backward later JOIN forward f ON f.site_id = later.site_id AND f.t = later.t - 1
)
SELECT reading_id, site_id, counted_at, trend, vehicles - trend AS "cycle", fitted AS holt_fitted,
       level AS holt_level, slope AS holt_slope
FROM numbered_readings LEFT JOIN forward USING (site_id, t) LEFT JOIN backward USING (site_id, t)
