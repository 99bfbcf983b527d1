WITH RECURSIVE walked AS (
    SELECT site_id, t, year(counted_at) AS year_no, vehicles AS last_kept, true AS kept
    FROM numbered_readings WHERE t = 1
    UNION ALL
    SELECT r.site_id, r.t, year(counted_at), if(abs(vehicles - last_kept) > 10, vehicles, last_kept),
           abs(vehicles - last_kept) > 10
    FROM walked w JOIN numbered_readings r ON r.site_id = w.site_id AND r.t = w.t + 1
), falls AS (
    SELECT site_id, year_no, max(last_kept) OVER (PARTITION BY site_id, year_no ORDER BY t) - last_kept AS fall
    FROM walked WHERE kept
), years AS (SELECT site_id, unnest(generate_series(min(year_no), max(year_no))) AS year_no FROM falls GROUP BY site_id)
SELECT site_id, year_no::INT AS year_no, count(fall) AS n_kept, max(fall) AS largest_fall
FROM years LEFT JOIN falls USING (site_id, year_no) GROUP BY ALL
