SELECT keyword, week_date, avg(interest) AS interest, year(week_date)::INT AS year_no,
       row_number() OVER (PARTITION BY keyword, year(week_date) ORDER BY week_date)::INT AS week_in_year
FROM search_interest
WHERE interest IS NOT NULL
GROUP BY keyword, week_date
