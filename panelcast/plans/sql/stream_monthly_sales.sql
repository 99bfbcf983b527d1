SELECT store_id, category, date_trunc('month', order_date)::DATE AS month_date, count(*) AS n_lines,
       sum(amount) AS amount_sum, avg(amount) AS amount_mean, count(DISTINCT order_date)::INT AS sale_days
FROM store_orders WHERE isfinite(amount) GROUP BY ALL
