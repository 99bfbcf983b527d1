WITH binned AS (
    SELECT *, unnest(['W', 'M', 'Q', 'A', 'MS', 'QS', 'AS']) AS freq,
           unnest(['7 days', '1 month', '3 months', '1 year', '1 month', '3 months', '1 year'])::INTERVAL AS width,
           date_trunc(unnest(['week', 'month', 'quarter', 'year', 'month', 'quarter', 'year']), trade_date) AS opens
    FROM unique_quotes
), bins AS (
    SELECT ticker, freq, width, unnest(generate_series(min(opens), max(opens), width)) AS opens
    FROM binned GROUP BY ticker, freq, width
)
SELECT ticker, freq, if(freq LIKE '_S', opens, opens + width - INTERVAL 1 DAY)::DATE AS bin_label,
       count(trade_date) AS trading_days, avg(close_price) AS close_mean, max(close_price) AS close_max,
       avg(volume) AS volume_mean, coalesce(sum(volume), 0)::BIGINT AS volume_sum
FROM bins LEFT JOIN binned USING (ticker, freq, width, opens) GROUP BY ALL
