WITH compared AS (
    SELECT 'categories' AS table_name, own.id, count(other.id) AS copies,
           coalesce(bool_or(own IS NOT DISTINCT FROM other), false) AS is_equal
    FROM shop_categories own FULL JOIN shop_categories other ON own.id = other.id
    GROUP BY own.id
    UNION ALL
    SELECT 'order_statuses' AS table_name, own.id, count(other.id) AS copies,
           coalesce(bool_or(own IS NOT DISTINCT FROM other), false) AS is_equal
    FROM shop_order_statuses own FULL JOIN shop_order_statuses other ON own.id = other.id
    GROUP BY own.id
    UNION ALL
    SELECT 'customers' AS table_name, own.id, count(other.id) AS copies,
           coalesce(bool_or(own IS NOT DISTINCT FROM other), false) AS is_equal
    FROM shop_customers own FULL JOIN standby_customers other ON own.id = other.id
    GROUP BY own.id
    UNION ALL
    SELECT 'products' AS table_name, own.id, count(other.id) AS copies,
           coalesce(bool_or(own IS NOT DISTINCT FROM other), false) AS is_equal
    FROM shop_products own FULL JOIN standby_products other ON own.id = other.id
    GROUP BY own.id
    UNION ALL
    SELECT 'orders' AS table_name, own.id, count(other.id) AS copies,
           coalesce(bool_or(own IS NOT DISTINCT FROM other), false) AS is_equal
    FROM shop_orders own FULL JOIN standby_orders other ON own.id = other.id
    GROUP BY own.id
    UNION ALL
    SELECT 'order_items' AS table_name, own.id, count(other.id) AS copies,
           coalesce(bool_or(own IS NOT DISTINCT FROM other), false) AS is_equal
    FROM shop_order_items own FULL JOIN standby_order_items other ON own.id = other.id
    GROUP BY own.id
)
SELECT table_name,
       count(id) FILTER (is_equal) AS equal_rows,
       count(id) FILTER (copies > 0 AND NOT is_equal) AS changed_rows,
       count(id) FILTER (copies = 0) AS missing_rows,
       (coalesce(sum(copies), 0) - count(id) FILTER (copies > 0))::BIGINT AS extra_rows
FROM unnest(['categories', 'order_statuses', 'customers', 'products', 'orders', 'order_items'])
     AS names(table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
