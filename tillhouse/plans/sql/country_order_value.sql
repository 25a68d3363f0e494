WITH totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
    FROM shop_order_items
    GROUP BY ALL
), countries AS (
    SELECT country, count(DISTINCT c.id) AS customers_count, count(*) AS n,
           (100 * sum(order_total))::HUGEINT AS cents
    FROM shop_orders o
    JOIN totals t ON t.order_id = o.id
    JOIN shop_customers c ON o.customer_id = c.id
    GROUP BY ALL
)
SELECT country, customers_count, n AS orders_count,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(36, 0) * 0.01 AS avg_order_value
FROM countries
ORDER BY n DESC, country
