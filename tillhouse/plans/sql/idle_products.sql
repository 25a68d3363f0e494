WITH last_sales AS (
    SELECT product_id AS id, max(order_date) AS last_ordered
    FROM shop_order_items l
    JOIN shop_orders o ON l.order_id = o.id
    GROUP BY ALL
), today AS (
    SELECT max(order_date) AS today FROM shop_orders
)
SELECT id AS product_id, name, category_id, price, last_ordered,
       (today - last_ordered)::INT AS idle_days
FROM shop_products LEFT JOIN last_sales USING (id), today
WHERE last_ordered IS NULL OR idle_days >= 180
