WITH totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
    FROM shop_order_items
    GROUP BY ALL
), statuses AS (
    SELECT status_id, count(*) AS n, (100 * sum(order_total))::HUGEINT AS cents
    FROM shop_orders
    JOIN totals ON order_id = id
    GROUP BY ALL
)
SELECT status_id,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(36, 0) * 0.01 AS avg_order_value
FROM statuses
