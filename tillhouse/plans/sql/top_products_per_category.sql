WITH sold AS (
    SELECT category_id, strftime(order_date, '%Y-Q') || quarter(order_date) AS quarter, product_id,
           p.name AS product_name, sum(quantity)::BIGINT AS units_sold,
           sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
    FROM shop_order_items l
    JOIN shop_orders o ON l.order_id = o.id
    JOIN shop_products p ON l.product_id = p.id
    JOIN shop_categories k ON p.category_id = k.id
    GROUP BY ALL
)
SELECT category_id, quarter,
       row_number() OVER (PARTITION BY category_id, quarter
                          ORDER BY units_sold DESC, product_id)::INT AS place,
       product_id, product_name, units_sold, revenue
FROM sold
QUALIFY place <= 10
