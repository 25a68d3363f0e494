WITH buckets(measure, bucket) AS (
    SELECT 'country', country FROM shop_customers
    UNION ALL SELECT 'category', category_id::VARCHAR FROM shop_products
    UNION ALL SELECT 'price', (price - (price % 50 + 50) % 50)::BIGINT::VARCHAR FROM shop_products
    UNION ALL SELECT 'status', status_id::VARCHAR FROM shop_orders
    UNION ALL SELECT 'year', year(order_date)::VARCHAR FROM shop_orders
    UNION ALL SELECT 'lines_per_order',
                     (SELECT count(*) FROM shop_order_items WHERE order_id = o.id)::VARCHAR
              FROM shop_orders o
    UNION ALL SELECT 'quantity', quantity::VARCHAR FROM shop_order_items
), counts AS (
    SELECT measure, bucket, count(*) AS row_count,
           sum(count(*)) OVER (PARTITION BY measure)::BIGINT AS whole
    FROM buckets
    GROUP BY measure, bucket
)
SELECT measure, bucket, row_count,
       ((20000 * row_count + whole) // (2 * whole) * 0.01)::DECIMAL(5, 2) AS share_pct
FROM counts
