WITH stacked AS (
    SELECT 'monthly_series' AS source_table, series_id::VARCHAR AS series_key, 'amount' AS measure_name,
           month_date::TIMESTAMP AS observed_at, amount AS reading
    FROM monthly_series
    UNION ALL SELECT 'daily_births', district_id::VARCHAR, 'births', birth_date, births FROM daily_births
    UNION ALL SELECT 'daily_quotes', ticker, 'close_price', trade_date, close_price FROM daily_quotes
    UNION ALL SELECT 'daily_quotes', ticker, 'volume', trade_date, volume FROM daily_quotes
    UNION ALL SELECT 'macro_quarters', economy_id::VARCHAR, name, quarter_end, value
    FROM (UNPIVOT macro_quarters ON COLUMNS(* EXCLUDE (economy_id, quarter_end, year_no, quarter_no)))
)
SELECT * FROM stacked WHERE isfinite(reading)
