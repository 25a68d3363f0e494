WITH winners AS (
    SELECT order_id AS id, customer_id, status_id, order_date
    FROM order_changes
    WHERE customer_id IS NOT NULL AND status_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) = 1
), current_orders AS (
    SELECT * FROM winners
    UNION ALL SELECT * FROM shop_orders WHERE id NOT IN (SELECT id FROM winners)
)
SELECT o.id AS order_id, c.name AS customer_name, email, city, order_date
FROM current_orders o
JOIN shop_customers c ON o.customer_id = c.id
WHERE status_id IN (SELECT id FROM shop_order_statuses WHERE name = 'new')
