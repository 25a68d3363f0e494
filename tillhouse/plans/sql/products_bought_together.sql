WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS support
    FROM shop_order_items
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.support AS orders_a, b.support AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.support * b.support) AS lift
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 3
