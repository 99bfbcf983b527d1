WITH weeks AS (
    SELECT DISTINCT year(week_date)::INT AS year_no, unnest(range(1, 54))::INT AS week_no
    FROM (SELECT DISTINCT week_date FROM search_interest) WHERE year(week_date) BETWEEN 2020 AND 2023
)
SELECT year_no, week_no,
       coalesce(list_sort(list(DISTINCT holiday_name) FILTER (week(holiday_date) = week_no)), []) AS holidays,
       coalesce(list_sort(list(DISTINCT holiday_name) FILTER (holiday_name IS NOT NULL)), []) AS upcoming
FROM weeks LEFT JOIN holiday_dates
    ON country IN ('US', 'GB', 'IN') AND year(holiday_date) = year_no AND week(holiday_date) - week_no BETWEEN 0 AND 2
GROUP BY year_no, week_no
