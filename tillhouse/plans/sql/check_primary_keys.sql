WITH ids(table_name, id) AS (
    SELECT 'categories', id FROM shop_categories
    UNION ALL SELECT 'order_statuses', id FROM shop_order_statuses
    UNION ALL SELECT 'customers', id FROM shop_customers
    UNION ALL SELECT 'products', id FROM shop_products
    UNION ALL SELECT 'orders', id FROM shop_orders
    UNION ALL SELECT 'order_items', id FROM shop_order_items
    UNION ALL SELECT 'order_items', id FROM incoming_lines
)
SELECT table_name, id, count(*) AS occurrences
FROM ids
GROUP BY ALL
HAVING occurrences > 1 OR id IS NULL
