WITH months AS (
    SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders,
           count(*) FILTER (s.name = 'cancelled') AS cancelled_orders
    FROM shop_orders o
    JOIN shop_order_statuses s ON o.status_id = s.id
    GROUP BY ALL
)
SELECT *,
       ((20000 * cancelled_orders + total_orders) // (2 * total_orders) * 0.01)::DECIMAL(5, 2)
           AS cancel_rate_pct
FROM months
ORDER BY month
