WITH totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
    FROM shop_order_items
    GROUP BY ALL
)
SELECT c.id AS customer_id, c.name, c.email, c.city,
       count(*) AS total_orders, sum(order_total) AS total_spent
FROM shop_orders o
JOIN totals t ON t.order_id = o.id
JOIN shop_customers c ON o.customer_id = c.id
WHERE o.status_id IN (SELECT id FROM shop_order_statuses WHERE name <> 'cancelled')
GROUP BY ALL
HAVING total_orders >= 10
ORDER BY total_spent DESC, c.id
LIMIT 20
