WITH totals AS (
    SELECT floor(epoch(counted_at) / 300)::BIGINT AS period, sum(vehicles) AS y FROM traffic_readings GROUP BY ALL
), periods AS (
    SELECT period, coalesce(y, 0) AS vehicles
    FROM (SELECT unnest(range(min(period), max(period) + 1)) AS period FROM totals) LEFT JOIN totals USING (period)
), trends AS (
    SELECT *, period % 288 AS phase,
           (sum(vehicles) OVER (w ROWS BETWEEN 144 PRECEDING AND 144 FOLLOWING)
               - (lag(vehicles, 144) OVER w + lead(vehicles, 144) OVER w) / 2) / 288 AS trend
    FROM periods WINDOW w AS (ORDER BY period) QUALIFY count(*) OVER () >= 576
), seasons AS (
    SELECT phase, avg(vehicles - trend) - avg(avg(vehicles - trend)) OVER () AS seasonal FROM trends GROUP BY phase
)
SELECT make_timestamp(period * 300000000) AS period_start, vehicles, trend, seasonal,
       vehicles - trend - seasonal AS residual
FROM trends JOIN seasons USING (phase)
