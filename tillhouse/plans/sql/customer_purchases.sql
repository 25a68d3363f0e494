SELECT l.id AS line_id, customer_id, country, order_id, s.name AS status, product_id, quantity
FROM shop_order_items l
JOIN shop_orders o ON l.order_id = o.id
JOIN shop_customers c ON o.customer_id = c.id
JOIN shop_order_statuses s ON o.status_id = s.id
