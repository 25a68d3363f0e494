WITH by_path AS (
    SELECT 'products' AS table_name, 'category_id' AS column_name,
           category_id AS value, * FROM shop_products
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, 'customer_id' AS column_name,
           customer_id AS value, * FROM shop_orders
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, 'status_id' AS column_name,
           status_id AS value, * FROM shop_orders
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, 'order_date' AS column_name,
           order_date - DATE '1970-01-01' AS value, * FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, 'order_id' AS column_name,
           order_id AS value, * FROM shop_order_items
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, 'product_id' AS column_name,
           product_id AS value, * FROM shop_order_items
), counted AS (
    SELECT column_name, value, count(*) AS n FROM by_path GROUP BY ALL
), extremes AS (
    SELECT column_name, first(value ORDER BY n DESC, value) AS commonest,
           first(value ORDER BY n, value DESC) AS rarest
    FROM counted GROUP BY ALL
)
SELECT by_path.* EXCLUDE (value)
FROM by_path JOIN extremes USING (column_name)
WHERE value IN (commonest, rarest)
