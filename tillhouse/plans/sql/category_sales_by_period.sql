WITH sold AS (
    SELECT category_id, k.name AS category, order_id, customer_id, quantity, unit_price,
           unnest([strftime(order_date, '%Y-%m'),
                   strftime(order_date, '%Y-Q') || quarter(order_date),
                   strftime(order_date, '%Y'), 'all']) AS period
    FROM shop_order_items l
    JOIN shop_orders o ON l.order_id = o.id
    JOIN shop_products p ON l.product_id = p.id
    JOIN shop_categories k ON p.category_id = k.id
)
SELECT category_id, period, category, count(DISTINCT order_id) AS orders_count,
       count(DISTINCT customer_id) AS buyers_count, sum(quantity)::BIGINT AS units_sold,
       sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM sold
GROUP BY ALL
