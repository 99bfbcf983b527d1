WITH years AS (
    SELECT ticker, unnest(generate_series(year(min(trade_date)), year(max(trade_date)))) AS year_no
    FROM unique_quotes GROUP BY ticker
), firsts AS (
    SELECT *, year(trade_date) AS year_no FROM unique_quotes
    QUALIFY row_number() OVER (PARTITION BY ticker, year(trade_date) ORDER BY trade_date) = 1
)
SELECT ticker, make_date(year_no, 12, 31) AS year_end, trade_date, close_price, volume
FROM years LEFT JOIN firsts USING (ticker, year_no)
