WITH totals AS (
    SELECT o_orderpriority AS priority, date_trunc('month', o_orderdate)::DATE AS month_date, sum(o_totalprice) AS total
    FROM orders WHERE o_orderpriority IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(o_totalprice) GROUP BY ALL
), months AS (
    SELECT priority, unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date
    FROM totals GROUP BY priority
), filled AS (
    SELECT priority, month_date, coalesce(total, 0) AS revenue FROM months LEFT JOIN totals USING (priority, month_date)
)
SELECT *, if(row_number() OVER w >= 12, avg(revenue) OVER (w ROWS 11 PRECEDING), NULL) AS mean_12,
       revenue - lag(revenue, 12) OVER w AS yoy_change
FROM filled WINDOW w AS (PARTITION BY priority ORDER BY month_date)
