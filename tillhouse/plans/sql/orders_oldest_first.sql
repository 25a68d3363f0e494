SELECT id AS order_id, customer_id, status_id, order_date
FROM shop_orders
ORDER BY order_date, id
