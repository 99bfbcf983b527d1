WITH deviations AS (
    SELECT *, observed - avg(observed) OVER (PARTITION BY series_id) AS e,
           floor(4 * (n / 100) ** 0.25)::INT AS lags_used
    FROM monthly_panel
), variances AS (
    SELECT a.series_id, sum((1 - abs(a.row_index - b.row_index) / (a.lags_used + 1)) * a.e * b.e / a.n) AS long_run
    FROM deviations a JOIN deviations b ON a.series_id = b.series_id AND abs(a.row_index - b.row_index) <= a.lags_used
    GROUP BY a.series_id
), sums AS (
    SELECT *, sum(e) OVER (PARTITION BY series_id ORDER BY row_index) AS partial_sum FROM deviations
)
SELECT series_id, n, lags_used,
       if(max(observed) > min(observed), sum(partial_sum ** 2) / (n ** 2 * long_run), NULL) AS statistic,
       statistic <= 0.463 AS stationary
FROM sums JOIN variances USING (series_id) GROUP BY series_id, n, lags_used, long_run
