WITH totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
    FROM shop_order_items
    GROUP BY ALL
), winners AS (
    SELECT order_id, status_id, order_date
    FROM order_changes
    WHERE status_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, event_id DESC) = 1
), states AS (
    SELECT id AS order_id, status_id, order_date, -1 AS sign FROM shop_orders
    UNION ALL SELECT *, 1 FROM winners
    UNION ALL SELECT id, status_id, order_date, 1
              FROM shop_orders WHERE id NOT IN (SELECT order_id FROM winners)
)
SELECT strftime(order_date, '%Y-%m') AS month, status_id,
       count(*) FILTER (sign = 1) AS orders_count,
       coalesce(sum(order_total) FILTER (sign = 1), 0) AS revenue,
       sum(sign)::BIGINT AS orders_change, coalesce(sum(sign * order_total), 0) AS revenue_change
FROM states
LEFT JOIN totals USING (order_id)
GROUP BY ALL
