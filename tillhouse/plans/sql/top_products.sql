WITH sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units_sold,
           sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
    FROM shop_order_items
    GROUP BY ALL
)
SELECT product_id, p.name AS product_name, k.name AS category, units_sold, revenue
FROM sold
JOIN shop_products p ON product_id = p.id
JOIN shop_categories k ON p.category_id = k.id
ORDER BY units_sold DESC, product_id
LIMIT 10
