WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(counted_at)), max(counted_at), INTERVAL 1 HOUR)) AS t
    FROM traffic_counts
)
SELECT t AS hour_start, t::DATE AS calendar_date, date_trunc('year', t)::DATE AS year_start,
       year(t)::INT AS year_no, month(t)::INT AS month_no, day(t)::INT AS day_no, hour(t)::INT AS hour_no,
       (isodow(t) - 1)::INT AS weekday_no, week(t)::INT AS iso_week, (isodow(t) > 5)::INT AS weekend,
       strftime(t, '%a-%B-%d') AS day_label, strftime(t, '%Y-%-m') AS month_label
FROM hours
