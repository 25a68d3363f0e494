WITH totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
    FROM shop_order_items
    GROUP BY ALL
), buyers AS (
    SELECT customer_id,
           ((SELECT max(order_date) FROM shop_orders) - max(order_date))::INT AS recency_days,
           count(*) AS total_orders, sum(order_total) AS total_spent, count(*) OVER () AS n
    FROM shop_orders
    JOIN totals ON order_id = id
    WHERE status_id IN (SELECT id FROM shop_order_statuses WHERE name <> 'cancelled')
      AND customer_id IN (SELECT id FROM shop_customers)
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // n)::INT AS spend_score
FROM buyers
