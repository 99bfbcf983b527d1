WITH days AS (
    SELECT store_id, order_date, category, sum(amount) AS total FROM store_orders WHERE isfinite(amount) GROUP BY ALL
)
SELECT store_id, order_date, a.total AS furniture, b.total AS office_supplies, a.total - b.total AS difference
FROM (FROM days WHERE category = 'Furniture') a
FULL JOIN (FROM days WHERE category = 'Office Supplies') b USING (store_id, order_date)
