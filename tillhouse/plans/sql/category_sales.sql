WITH sold AS (
    SELECT p.category_id, count(DISTINCT l.order_id) AS orders_count,
           sum(l.quantity)::BIGINT AS units_sold,
           sum(l.quantity * l.unit_price::DECIMAL(38, 2)) AS revenue
    FROM shop_order_items l
    JOIN shop_products p ON l.product_id = p.id
    GROUP BY ALL
)
SELECT category_id, k.name AS category, orders_count, units_sold, revenue
FROM sold
JOIN shop_categories k ON category_id = k.id
ORDER BY revenue DESC, category_id
