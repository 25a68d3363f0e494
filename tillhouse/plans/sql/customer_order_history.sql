SELECT customer_id, email, o.id AS order_id, order_date
FROM shop_customers c
JOIN shop_orders o ON o.customer_id = c.id
