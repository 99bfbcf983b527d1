SELECT column_name, value, count(*) AS n
FROM store_orders
UNPIVOT INCLUDE NULLS (value FOR column_name IN (category, sub_category, segment, sales_region, ship_mode))
GROUP BY ALL
