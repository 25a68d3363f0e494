WITH products AS (
    SELECT id, if(category_id IN (SELECT id FROM shop_categories), 'loaded', 'orphan') AS fate
    FROM shop_products
), placed AS (
    SELECT id, if(customer_id IN (SELECT id FROM shop_customers)
                  AND status_id IN (SELECT id FROM shop_order_statuses), 'loaded', 'orphan') AS fate
    FROM shop_orders
), fates(table_name, fate) AS (
    SELECT 'categories', 'loaded' FROM shop_categories
    UNION ALL SELECT 'order_statuses', 'loaded' FROM shop_order_statuses
    UNION ALL SELECT 'customers', 'loaded' FROM shop_customers
    UNION ALL SELECT 'products', fate FROM products
    UNION ALL SELECT 'orders', fate FROM placed
    UNION ALL
    SELECT 'order_items', CASE WHEN o.id IS NULL OR p.id IS NULL THEN 'orphan'
                               WHEN o.fate = 'loaded' AND p.fate = 'loaded' THEN 'loaded'
                               ELSE 'dependent' END
    FROM shop_order_items l
    LEFT JOIN placed o ON l.order_id = o.id
    LEFT JOIN products p ON l.product_id = p.id
), names(table_name) AS (
    SELECT unnest(['categories', 'order_statuses', 'customers', 'products', 'orders',
                   'order_items'])
)
SELECT table_name, count(*) FILTER (fate = 'loaded') AS loaded_rows,
       count(*) FILTER (fate = 'orphan') AS orphan_rows,
       count(*) FILTER (fate = 'dependent') AS dependent_rows
FROM names
LEFT JOIN fates USING (table_name)
GROUP BY table_name
