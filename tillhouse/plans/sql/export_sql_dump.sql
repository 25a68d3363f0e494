WITH literals(table_name, id, others) AS (
    SELECT 'categories', id, '''' || replace(name, '''', '''''') || '''' FROM shop_categories
    UNION ALL
    SELECT 'order_statuses', id, '''' || replace(name, '''', '''''') || ''''
    FROM shop_order_statuses
    UNION ALL
    SELECT 'customers', id, array_to_string(
        ['''' || replace(value, '''', '''''') || ''''
         FOR value IN [name, email, city, country,
                       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')]], ',')
    FROM shop_customers
    UNION ALL
    SELECT 'products', id,
           concat_ws(',', '''' || replace(name, '''', '''''') || '''', category_id, price)
    FROM shop_products
    UNION ALL
    SELECT 'orders', id, concat_ws(',', customer_id, status_id, '''' || order_date || '''')
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', id, concat_ws(',', order_id, product_id, quantity, unit_price)
    FROM shop_order_items
)
SELECT table_name, id, format('INSERT INTO {} VALUES({},{});', table_name, id, others) AS sql_text
FROM literals
