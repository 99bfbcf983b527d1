WITH ends AS (SELECT *, counted_at::DATE AS day, last_day(counted_at::DATE + 1) AS month_end FROM traffic_rows)
SELECT reading_id, vehicles, counted_at + INTERVAL 1 DAY AS next_day,
       counted_at + to_days(month_end - day) AS month_end_1,
       counted_at + to_days(last_day(month_end + 1) - day) AS month_end_2,
       counted_at + INTERVAL '4 hours 15 minutes' AS plus_short,
       counted_at + INTERVAL '1 day 4 hours 15 minutes 2 seconds 8 milliseconds' AS plus_long
FROM ends
