WITH counted AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_order
    FROM shop_orders
    WHERE status_id IN (SELECT id FROM shop_order_statuses WHERE name <> 'cancelled')
      AND customer_id IN (SELECT id FROM shop_customers)
), cells AS (
    SELECT strftime(first_order, '%Y-%m') AS cohort,
           datediff('month', first_order, order_date)::INT AS months_since,
           count(DISTINCT customer_id) AS n
    FROM counted
    GROUP BY ALL
)
SELECT cohort, c.months_since, start.n AS cohort_size, c.n AS active_customers,
       ((20000 * c.n + start.n) // (2 * start.n) * 0.01)::DECIMAL(5, 2) AS retention_pct
FROM cells c
JOIN cells start USING (cohort)
WHERE start.months_since = 0
