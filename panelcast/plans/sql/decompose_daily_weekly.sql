WITH means AS (
    SELECT 'births' AS source, district_id::VARCHAR AS series_key, 7 AS m, 1 AS days, birth_date AS period_date,
           avg(births) AS y
    FROM daily_births WHERE births IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'interest', keyword, 52, 7, date_trunc('week', week_date)::DATE + 6, avg(interest)
    FROM search_interest WHERE interest IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT source, series_key, m,
           unnest(generate_series(min(period_date), max(period_date), to_days(days)))::DATE AS period_date
    FROM means GROUP BY source, series_key, m, days
), filled AS (
    SELECT source, series_key, m, period_date, last_value(y IGNORE NULLS) OVER w AS observed,
           row_number() OVER w % m AS phase, count(*) OVER (PARTITION BY source, series_key) AS n
    FROM calendar LEFT JOIN means USING (source, series_key, m, period_date)
    WINDOW w AS (PARTITION BY source, series_key ORDER BY period_date)
), trends AS (
    SELECT *, lag(observed, m // 2) OVER w + lead(observed, m // 2) OVER w AS both_ends,
           sum(observed) OVER (w ROWS BETWEEN m // 2 PRECEDING AND m // 2 FOLLOWING) AS total,
           (total - (1 - m % 2) * both_ends / 2) / m AS trend
    FROM filled WHERE n >= 2 * m WINDOW w AS (PARTITION BY source, series_key ORDER BY period_date)
), seasons AS (
    SELECT source, series_key, phase,
           avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY source, series_key) AS seasonal
    FROM trends GROUP BY source, series_key, phase
)
SELECT source, series_key, period_date, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trends JOIN seasons USING (source, series_key, phase)
