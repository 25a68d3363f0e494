WITH earners AS (
    SELECT product_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
    FROM shop_order_items
    WHERE product_id IN (SELECT id FROM shop_products)
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS running_revenue,
           sum(revenue) OVER () AS whole
    FROM earners
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (whole),
       CASE WHEN 100 * (running_revenue - revenue) < 80 * whole THEN 'A'
            WHEN 100 * (running_revenue - revenue) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
