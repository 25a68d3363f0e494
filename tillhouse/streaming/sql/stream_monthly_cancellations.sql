WITH winners AS (
    SELECT order_id AS id, customer_id, status_id, order_date
    FROM order_changes
    WHERE customer_id IS NOT NULL AND status_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) = 1
), current_orders AS (
    SELECT * FROM winners
    UNION ALL SELECT * FROM shop_orders WHERE id NOT IN (SELECT id FROM winners)
), months AS (
    SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders,
           count(*) FILTER (s.name = 'cancelled') AS cancelled_orders
    FROM current_orders o
    JOIN shop_order_statuses s ON o.status_id = s.id
    GROUP BY ALL
)
SELECT *,
       ((20000 * cancelled_orders + total_orders) // (2 * total_orders) * 0.01)::DECIMAL(5, 2)
           AS cancel_rate_pct
FROM months
