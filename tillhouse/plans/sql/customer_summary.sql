WITH totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
    FROM shop_order_items
    GROUP BY ALL
), counted AS (
    SELECT *,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM shop_orders
    JOIN totals ON order_id = id
    WHERE status_id IN (SELECT id FROM shop_order_statuses WHERE name <> 'cancelled')
), spend AS (
    SELECT customer_id, category_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS spent
    FROM shop_order_items l
    JOIN counted USING (order_id)
    JOIN shop_products p ON l.product_id = p.id
    GROUP BY ALL
)
SELECT c.id AS customer_id, count(o.id) AS total_orders,
       coalesce(sum(order_total), 0) AS total_spent, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, max(gap)::INT AS longest_gap_days,
       (SELECT first(category_id ORDER BY spent DESC, category_id)
        FROM spend WHERE spend.customer_id = c.id) AS top_category_id
FROM shop_customers c
LEFT JOIN counted o ON o.customer_id = c.id
GROUP BY c.id
