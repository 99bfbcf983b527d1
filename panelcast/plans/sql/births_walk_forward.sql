WITH counts AS (
    SELECT DISTINCT * FROM daily_births WHERE births IS NOT NULL
), days AS (
    SELECT district_id, unnest(generate_series(min(birth_date), max(birth_date), INTERVAL 1 DAY))::DATE AS birth_date
    FROM counts GROUP BY district_id
), tested AS (
    SELECT district_id, birth_date, births::DOUBLE AS actual,
           avg(births) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS predicted
    FROM days ASOF JOIN counts USING (district_id, birth_date)
    WINDOW w AS (PARTITION BY district_id ORDER BY birth_date) QUALIFY row_number() OVER w > 90
)
SELECT *, sqrt(avg((actual - predicted) ** 2) OVER (PARTITION BY district_id)) AS rmse FROM tested
