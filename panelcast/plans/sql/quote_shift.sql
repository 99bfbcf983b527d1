SELECT ticker, trade_date, lag(close_price) OVER w AS close_prev, lag(volume) OVER w AS volume_prev,
       lead(close_price, 3) OVER w AS close_ahead_3, lead(volume, 3) OVER w AS volume_ahead_3
FROM unique_quotes WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
