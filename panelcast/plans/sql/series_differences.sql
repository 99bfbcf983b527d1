WITH once AS (
    SELECT *, observed - lag(observed) OVER s AS diff_1, observed - lag(observed, 12) OVER s AS diff_12
    FROM monthly_panel WINDOW s AS (PARTITION BY series_id ORDER BY month_date)
)
SELECT series_id, month_date, observed, diff_1, diff_1 - lag(diff_1) OVER w AS diff_2,
       diff_12, diff_12 - lag(diff_12) OVER w AS diff_12_1
FROM once WINDOW w AS (PARTITION BY series_id ORDER BY month_date)
