WITH bounded AS (
    SELECT *, min(close_price) OVER own AS low, max(close_price) OVER own AS high,
           min(close_price) OVER () AS lowest, max(close_price) OVER () AS highest
    FROM unique_quotes WINDOW own AS (PARTITION BY ticker)
)
SELECT ticker, trade_date, (close_price - low) / if(high > low, high - low, 1) AS scaled_in_series,
       100 * (close_price - lowest) / if(highest > lowest, highest - lowest, 1) AS scaled_overall
FROM bounded
