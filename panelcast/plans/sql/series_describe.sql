SELECT site_id, count(vehicles) AS n, avg(vehicles) AS mean_value, stddev_samp(vehicles) AS std_value,
       min(vehicles) AS min_value, quantile_cont(vehicles, 0.25) AS q25, quantile_cont(vehicles, 0.5) AS q50,
       quantile_cont(vehicles, 0.75) AS q75, max(vehicles) AS max_value
FROM traffic_rows GROUP BY site_id
