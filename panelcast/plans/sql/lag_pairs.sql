WITH bases AS (
    SELECT district_id, birth_date, unnest(['level', 'diff']) AS basis,
           unnest([births, births - lag(births) OVER (PARTITION BY district_id ORDER BY birth_date)]) AS this_value
    FROM (SELECT DISTINCT * FROM daily_births)
)
SELECT district_id, basis, birth_date,
       lag(this_value) OVER (PARTITION BY district_id, basis ORDER BY birth_date) AS previous_value, this_value
FROM bases QUALIFY previous_value IS NOT NULL AND this_value IS NOT NULL
