SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS row_no, close_price, volume
FROM unique_quotes WHERE year(trade_date) = 2017
