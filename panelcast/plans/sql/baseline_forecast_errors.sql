WITH training AS (
    SELECT series_id, avg(observed) AS mean, arg_min(observed, row_index) AS opening,
           arg_max(observed, row_index) AS closing
    FROM monthly_panel WHERE n >= 24 AND row_index < n - 12 GROUP BY series_id
), tested AS (
    SELECT *, lag(observed, 12) OVER (PARTITION BY series_id ORDER BY row_index) AS year_before
    FROM monthly_panel QUALIFY row_index >= n - 12
), errors AS (
    SELECT series_id, unnest(['mean', 'last', 'drift', 'seasonal']) AS model,
           observed - unnest([mean, closing, opening + row_index * (closing - opening) / (n - 13), year_before]) AS e
    FROM tested JOIN training USING (series_id)
)
SELECT series_id, model, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse,
       rmse <= min(rmse) OVER (PARTITION BY series_id) + 1e-6 AS best
FROM errors GROUP BY series_id, model
