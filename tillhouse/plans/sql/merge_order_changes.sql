WITH winners AS (
    SELECT order_id AS id, customer_id, status_id, order_date
    FROM order_changes
    WHERE customer_id IN (SELECT id FROM shop_customers)
      AND status_id IN (SELECT id FROM shop_order_statuses)
      AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) = 1
)
SELECT w.*, CASE WHEN o.id IS NULL THEN 'inserted' WHEN o = w THEN 'unchanged' ELSE 'updated' END
           AS action
FROM winners w
LEFT JOIN shop_orders o ON w.id = o.id
UNION ALL
SELECT *, 'unchanged' FROM shop_orders WHERE id NOT IN (SELECT id FROM winners)
