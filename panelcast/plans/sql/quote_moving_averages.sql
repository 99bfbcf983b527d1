SELECT ticker, trade_date, close_price,
       if(count(close_price) OVER (w ROWS 4 PRECEDING) = 5, avg(close_price) OVER (w ROWS 4 PRECEDING), NULL) AS mean_5,
       if(count(close_price) OVER (w ROWS 29 PRECEDING) = 30, avg(close_price) OVER (w ROWS 29 PRECEDING), NULL)
           AS mean_30,
       avg(close_price) OVER w AS mean_so_far
FROM unique_quotes WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
