WITH means AS (
    SELECT series_id, date_trunc('month', month_date)::DATE AS month_date, avg(amount) AS observed
    FROM monthly_series WHERE isfinite(amount) GROUP BY ALL
), months AS (
    SELECT series_id, unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date
    FROM means GROUP BY series_id
)
SELECT series_id, month_date, observed,
       (row_number() OVER (PARTITION BY series_id ORDER BY month_date) - 1)::INT AS row_index,
       count(*) OVER (PARTITION BY series_id)::INT AS n
FROM months ASOF JOIN means USING (series_id, month_date)
