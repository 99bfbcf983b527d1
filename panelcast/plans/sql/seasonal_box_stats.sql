WITH points AS (
    SELECT keyword, interest, unnest(['month', 'week']) AS grain,
           unnest([month(week_date), week_in_year])::INT AS period_no
    FROM weekly_means WHERE year_no BETWEEN 2020 AND 2023
), boxed AS (
    SELECT *, quantile_cont(interest, 0.25) OVER box AS q25, quantile_cont(interest, 0.5) OVER box AS q50,
           quantile_cont(interest, 0.75) OVER box AS q75,
           greatest(q25 - interest, interest - q75) <= 1.5 * (q75 - q25) + 1e-9 AS inside
    FROM points WINDOW box AS (PARTITION BY keyword, grain, period_no)
)
SELECT keyword, grain, period_no, count(*) AS n, q25, q50, q75,
       least(min(interest) FILTER (inside), q25) AS whisker_low,
       greatest(max(interest) FILTER (inside), q75) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM boxed GROUP BY keyword, grain, period_no, q25, q50, q75
