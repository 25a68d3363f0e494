WITH offered(table_name, column_name, repeated_value) AS (
    SELECT 'customers', 'email', email FROM shop_customers
    UNION ALL SELECT 'customers', 'email', email FROM incoming_customers WHERE email IS NOT NULL
    UNION ALL SELECT 'categories', 'name', name FROM shop_categories
    UNION ALL SELECT 'order_statuses', 'name', name FROM shop_order_statuses
)
SELECT *, count(*) AS occurrences FROM offered GROUP BY ALL HAVING occurrences > 1
