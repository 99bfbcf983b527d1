-- Empty minutes are zero, so only the pairs of minutes with readings are multiplied, and the mean is taken out after.
WITH totals AS (
    SELECT epoch(date_trunc('minute', counted_at))::BIGINT // 60 AS minute, sum(vehicles) AS y
    FROM traffic_readings GROUP BY ALL
), minutes AS (SELECT minute - min(minute) OVER () AS t, y FROM totals),
whole AS (SELECT max(t) + 1 AS n, sum(y) / (max(t) + 1) AS mean FROM minutes),
products AS (
    SELECT b.t - a.t AS k, sum(a.y * b.y) AS product
    FROM minutes a JOIN minutes b ON b.t BETWEEN a.t AND a.t + 10080 GROUP BY ALL
), lags AS (
    SELECT k, n, mean, coalesce(product, 0) AS product, coalesce(head.y, 0) + coalesce(tail.y, 0) AS unpaired
    FROM whole JOIN range(10081) AS lag(k) ON k < n LEFT JOIN products USING (k)
    LEFT JOIN minutes head ON head.t = k - 1 LEFT JOIN minutes tail ON tail.t = n - k
), covariances AS (
    SELECT k, n, (product + mean * sum(unpaired) OVER (ORDER BY k) - (n + k) * mean * mean) / n AS c FROM lags
), correlations AS (SELECT *, c / first(c) OVER by_lag AS acf FROM covariances
    WINDOW by_lag AS (ORDER BY k) QUALIFY first(c) OVER by_lag > 0)
SELECT k::INT AS lag_no, n, c AS autocovariance, acf, 1.959964 / sqrt(n) AS flat_band,
       if(k = 0, 0, flat_band * sqrt(1 + 2 * coalesce(sum(if(k > 0, acf * acf, 0)) OVER shorter, 0))) AS bartlett_band
FROM correlations WINDOW shorter AS (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
