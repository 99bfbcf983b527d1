WITH falls AS (
    SELECT ticker, date_trunc('month', trade_date) AS opens,
           max(close_price) OVER (PARTITION BY ticker, last_day(trade_date) ORDER BY trade_date) - close_price AS fall
    FROM unique_quotes
), months AS (
    SELECT ticker, unnest(generate_series(min(opens), max(opens), INTERVAL 1 MONTH)) AS opens FROM falls GROUP BY ticker
)
SELECT ticker, last_day(opens) AS month_end, count(fall) AS n_prices, max(fall) AS largest_fall
FROM months LEFT JOIN falls USING (ticker, opens) GROUP BY ALL
