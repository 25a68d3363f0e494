WITH counts(table_name, row_count, nulls) AS (
    SELECT 'incoming_customers', count(*),
           MAP {'name': count(*) - count(name), 'email': count(*) - count(email),
                'city': count(*) - count(city), 'created_at': count(*) - count(created_at),
                'country': count(*) FILTER (country_given AND country IS NULL)}
    FROM incoming_customers
    UNION ALL
    SELECT 'incoming_lines', count(*),
           MAP {'id': count(*) - count(id), 'order_id': count(*) - count(order_id),
                'product_id': count(*) - count(product_id), 'quantity': count(*) - count(quantity),
                'unit_price': count(*) - count(unit_price)}
    FROM incoming_lines
    UNION ALL
    SELECT 'order_changes', count(*),
           MAP {'order_id': count(*) - count(order_id),
                'customer_id': count(*) - count(customer_id),
                'status_id': count(*) - count(status_id),
                'order_date': count(*) - count(order_date)}
    FROM order_changes
    UNION ALL
    SELECT 'price_changes', count(*), MAP {'price': count(*) - count(price)} FROM price_changes
)
SELECT table_name, unnest(map_keys(nulls)) AS column_name, row_count,
       unnest(map_values(nulls)) AS null_rows
FROM counts
