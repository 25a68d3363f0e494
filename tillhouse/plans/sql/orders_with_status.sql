SELECT o.id AS order_id, order_date, s.name AS status
FROM shop_orders o
JOIN shop_order_statuses s ON o.status_id = s.id
