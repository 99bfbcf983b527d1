WITH dated AS (
    SELECT 'monthly_series' AS source_table, series_id::VARCHAR AS series_key, month_date AS day,
           year(month_date) * 12 + month(month_date) AS period, day(month_date) <> 1 AS off_anchor
    FROM monthly_series
    UNION ALL
    SELECT 'search_interest', keyword, week_date, (week_date - DATE '1900-01-01') // 7, isodow(week_date) <> 7
    FROM search_interest
    UNION ALL
    SELECT 'daily_births', district_id::VARCHAR, birth_date, birth_date - DATE '1900-01-01', false FROM daily_births
)
SELECT source_table, series_key, count(*) AS n_rows, min(day) AS first_date, max(day) AS last_date,
       count(*) - count(DISTINCT period) AS repeated_rows,
       max(period) - min(period) + 1 - count(DISTINCT period) AS missing_periods,
       count(*) FILTER (off_anchor) AS off_anchor_rows,
       repeated_rows + missing_periods + off_anchor_rows = 0 AS conforms
FROM dated GROUP BY source_table, series_key
