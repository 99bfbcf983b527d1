WITH days AS (
    SELECT unnest(generate_series(min(order_date) - 800, max(order_date) + 800, INTERVAL 1 DAY))::DATE AS day
    FROM store_orders
), weekdays AS (
    FROM days WHERE isodow(day) <= 5
), open_days AS (
    FROM weekdays WHERE day NOT IN (SELECT holiday_date FROM holiday_dates WHERE country = 'US')
), anchors(freq, anchor_date) AS (
    SELECT unnest(['BMS', 'BM']), unnest([min(day), max(day)]) FROM weekdays GROUP BY date_trunc('month', day)
    UNION ALL
    SELECT unnest(['BQS', 'BQ']), unnest([min(day), max(day)]) FROM weekdays GROUP BY date_trunc('quarter', day)
    UNION ALL
    SELECT unnest(['BAS', 'BA']), unnest([min(day), max(day)]) FROM weekdays GROUP BY year(day)
    UNION ALL
    SELECT unnest(['CBMS', 'CBM']), unnest([min(day), max(day)]) FROM open_days GROUP BY date_trunc('month', day)
    UNION ALL SELECT 'SM', day FROM days WHERE day(day) = 15 OR day = last_day(day)
    UNION ALL SELECT 'SMS', day FROM days WHERE day(day) IN (1, 15)
), lines AS (
    SELECT store_id, order_date, amount, unnest((SELECT list(DISTINCT freq) FROM anchors)) AS freq
    FROM store_orders WHERE isfinite(amount)
), binned AS (
    SELECT store_id, l.freq, anchor_date, amount
    FROM lines l ASOF JOIN anchors a ON a.freq = l.freq AND anchor_date >= order_date
    WHERE l.freq IN ('BM', 'BQ', 'BA')
    UNION ALL
    SELECT store_id, l.freq, anchor_date, amount
    FROM lines l ASOF JOIN anchors a ON a.freq = l.freq AND anchor_date <= order_date
    WHERE l.freq NOT IN ('BM', 'BQ', 'BA')
), spans AS (
    SELECT store_id, freq, min(anchor_date) AS opens, max(anchor_date) AS closes FROM binned GROUP BY ALL
)
SELECT store_id, freq, anchor_date, count(amount) AS n_lines, coalesce(sum(amount), 0) AS amount_sum
FROM spans JOIN anchors USING (freq) LEFT JOIN binned USING (store_id, freq, anchor_date)
WHERE anchor_date BETWEEN opens AND closes GROUP BY ALL
