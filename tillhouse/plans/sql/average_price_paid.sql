WITH paid AS (
    SELECT product_id, count(*) AS n, (100 * sum(unit_price))::HUGEINT AS cents
    FROM shop_order_items
    GROUP BY ALL
)
SELECT product_id,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(36, 0) * 0.01 AS avg_price
FROM paid
