SELECT o.id AS order_id, c.name AS customer_name, c.email, c.city, o.order_date, 'new' AS status
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.id
WHERE o.status_id IN (SELECT id FROM shop_order_statuses WHERE name = 'new')
ORDER BY o.order_date, o.id
