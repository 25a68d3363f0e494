SELECT product_id, count(*) AS lines_count, count(DISTINCT order_id) AS orders_count
FROM shop_order_items
GROUP BY ALL
