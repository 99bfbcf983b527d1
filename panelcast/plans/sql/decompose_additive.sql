WITH trends AS (
    SELECT series_id, month_date, month(month_date) AS phase, observed,
           (sum(observed) OVER (w ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
               - (lag(observed, 6) OVER w + lead(observed, 6) OVER w) / 2) / 12 AS trend
    FROM monthly_panel WHERE n >= 24 WINDOW w AS (PARTITION BY series_id ORDER BY month_date)
), seasons AS (
    SELECT series_id, phase,
           avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY series_id) AS seasonal
    FROM trends GROUP BY series_id, phase
)
SELECT series_id, month_date, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trends JOIN seasons USING (series_id, phase)
