WITH seasons AS (
    SELECT *, unnest(['month', 'quarter']) AS grain, unnest([month(month_date), quarter(month_date)])::INT AS period_no
    FROM monthly_panel
), yearly AS (
    SELECT series_id, grain, period_no, year(month_date)::INT AS year_no, avg(observed) AS observed
    FROM seasons GROUP BY ALL
)
SELECT *, avg(observed) OVER (PARTITION BY series_id, grain, period_no) AS period_mean FROM yearly
