WITH binned AS (
    SELECT event_type, time_bucket(INTERVAL 2 MINUTE, ts) AS bin_start, value
    FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
), bins AS (
    SELECT event_type, unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 2 MINUTE)) AS bin_start
    FROM binned GROUP BY event_type
)
SELECT event_type, bin_start, count(value) AS n_events, coalesce(sum(value), 0) AS value_sum,
       avg(value) AS value_mean, min(value) AS value_min, max(value) AS value_max, stddev_samp(value) AS value_std
FROM bins LEFT JOIN binned USING (event_type, bin_start) GROUP BY ALL
