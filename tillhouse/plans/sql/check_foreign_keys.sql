SELECT 'products' AS table_name, id AS row_id, 'category_id' AS column_name,
       'categories' AS parent_table, category_id AS missing_id
FROM shop_products WHERE category_id NOT IN (SELECT id FROM shop_categories)
UNION ALL
SELECT 'orders', id, 'customer_id', 'customers', customer_id
FROM shop_orders WHERE customer_id NOT IN (SELECT id FROM shop_customers)
UNION ALL
SELECT 'orders', id, 'status_id', 'order_statuses', status_id
FROM shop_orders WHERE status_id NOT IN (SELECT id FROM shop_order_statuses)
UNION ALL
SELECT 'order_items', id, 'order_id', 'orders', order_id
FROM shop_order_items WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL
SELECT 'order_items', id, 'product_id', 'products', product_id
FROM shop_order_items WHERE product_id NOT IN (SELECT id FROM shop_products)
