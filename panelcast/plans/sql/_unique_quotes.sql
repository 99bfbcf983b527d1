SELECT DISTINCT ticker, trade_date, if(isfinite(close_price), close_price, NULL) AS close_price, volume
FROM daily_quotes
