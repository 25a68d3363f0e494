SELECT order_id, customer_id, status_id, order_date, changed_at,
       count(DISTINCT event_id) OVER (PARTITION BY order_id) AS events_count
FROM order_changes
WHERE customer_id IS NOT NULL AND status_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) = 1
