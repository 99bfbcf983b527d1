WITH trends AS (
    SELECT site_id, hour_start, hour(hour_start) AS phase, observed,
           (sum(observed) OVER (w ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
               - (lag(observed, 12) OVER w + lead(observed, 12) OVER w) / 2) / 24 AS trend
    FROM hourly_panel WHERE n >= 48 WINDOW w AS (PARTITION BY site_id ORDER BY hour_start)
), seasons AS (
    SELECT site_id, phase, avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY site_id) AS seasonal
    FROM trends GROUP BY site_id, phase
)
SELECT site_id, hour_start, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trends JOIN seasons USING (site_id, phase)
