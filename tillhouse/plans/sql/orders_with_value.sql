WITH totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
    FROM shop_order_items
    GROUP BY ALL
)
SELECT order_id, customer_id, status_id, order_date, order_total
FROM shop_orders
JOIN totals ON order_id = id
