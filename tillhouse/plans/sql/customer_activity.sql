SELECT 'signup' AS activity, id AS customer_id, (created_at AT TIME ZONE 'UTC')::DATE AS day
FROM shop_customers
UNION ALL
SELECT 'order', customer_id, order_date FROM shop_orders
