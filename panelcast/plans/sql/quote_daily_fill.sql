WITH days AS (
    SELECT ticker, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM unique_quotes GROUP BY ticker
)
SELECT days.ticker, calendar_date, own.ticker IS NOT NULL AS traded, priced.close_price,
       priced.trade_date AS price_date, coalesce(own.volume, 0) AS volume
FROM days
LEFT JOIN unique_quotes own ON own.ticker = days.ticker AND own.trade_date = calendar_date
ASOF LEFT JOIN (FROM unique_quotes WHERE close_price IS NOT NULL) priced
    ON priced.ticker = days.ticker AND priced.trade_date <= calendar_date
