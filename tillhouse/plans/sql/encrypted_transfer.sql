WITH contents(table_name, id, bytes, price) AS (
    SELECT 'categories', id, strlen(name), 0 FROM shop_categories
    UNION ALL SELECT 'order_statuses', id, strlen(name), 0 FROM shop_order_statuses
    UNION ALL SELECT 'customers', id, strlen(name || email || city || country), 0
              FROM shop_customers
    UNION ALL SELECT 'products', id, strlen(name), price FROM shop_products
    UNION ALL SELECT 'orders', id, 0, 0 FROM shop_orders
    UNION ALL SELECT 'order_items', id, 0, unit_price FROM shop_order_items
), names(table_name) AS (
    SELECT unnest(['categories', 'order_statuses', 'customers', 'products', 'orders',
                   'order_items'])
)
SELECT table_name, count(id) AS row_count, coalesce(sum(id), 0)::DECIMAL(38, 0) AS id_sum,
       coalesce(sum(bytes), 0)::BIGINT AS text_bytes,
       coalesce(sum(price), 0)::DECIMAL(38, 2) AS price_sum,
       0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows
FROM names
LEFT JOIN contents USING (table_name)
GROUP BY table_name
