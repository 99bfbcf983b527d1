SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days,
       min(close_price) AS min_close,
       first(trade_date ORDER BY close_price, trade_date) FILTER (close_price IS NOT NULL) AS min_close_date,
       max(close_price) AS max_close,
       first(trade_date ORDER BY close_price DESC, trade_date) FILTER (close_price IS NOT NULL) AS max_close_date,
       max(volume) AS max_volume,
       first(trade_date ORDER BY volume DESC, trade_date) FILTER (volume IS NOT NULL) AS max_volume_date
FROM unique_quotes GROUP BY ticker
