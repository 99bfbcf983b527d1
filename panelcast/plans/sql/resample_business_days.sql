WITH days AS (
    SELECT unnest(generate_series(min(counted_at)::DATE - 60, max(counted_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM traffic_readings
), open_days AS (
    SELECT 'B' AS freq, day AS business_day FROM days WHERE isodow(day) <= 5
    UNION ALL
    SELECT 'C', day FROM days
    WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM holiday_dates WHERE country = 'US')
), binned AS (
    SELECT site_id, r.freq, business_day, vehicles
    FROM (SELECT *, unnest(['B', 'C']) AS freq FROM traffic_readings) r
    ASOF JOIN open_days o ON o.freq = r.freq AND business_day <= counted_at::DATE
), spans AS (
    SELECT site_id, freq, min(business_day) AS opens, max(business_day) AS closes FROM binned GROUP BY ALL
)
SELECT site_id, freq, business_day, count(vehicles) AS readings, coalesce(sum(vehicles), 0) AS vehicles_sum,
       avg(vehicles) AS vehicles_mean
FROM spans JOIN open_days USING (freq) LEFT JOIN binned USING (site_id, freq, business_day)
WHERE business_day BETWEEN opens AND closes GROUP BY ALL
