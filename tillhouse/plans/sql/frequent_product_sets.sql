WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items
), twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS product_ids
    FROM baskets a JOIN baskets b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
), threes AS (
    SELECT order_id, list_append(s.product_ids, product_id) AS product_ids
    FROM twos s JOIN baskets USING (order_id)
    WHERE s.product_ids[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, product_id) >= 5
), fours AS (
    SELECT order_id, list_append(s.product_ids, product_id) AS product_ids
    FROM threes s JOIN baskets USING (order_id)
    WHERE s.product_ids[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, product_id) >= 5
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS orders_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ALL
