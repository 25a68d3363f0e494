WITH lines AS (
    SELECT DISTINCT id, order_id, product_id, quantity, unit_price, added_at
    FROM incoming_lines
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT (added_at AT TIME ZONE 'UTC')::DATE AS sales_date, category_id, k.name AS category,
       count(DISTINCT order_id) AS orders_count, sum(quantity)::BIGINT AS units_sold,
       sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM lines l
JOIN shop_products p ON l.product_id = p.id
JOIN shop_categories k ON p.category_id = k.id
GROUP BY ALL
