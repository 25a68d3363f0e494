SELECT product_id, p.name AS product_name, sum(quantity)::BIGINT AS units,
       count(DISTINCT o.id) AS orders_count,
       first(o.id ORDER BY order_date, o.id) AS oldest_order_id,
       min(order_date) AS oldest_order_date
FROM shop_order_items l
JOIN shop_orders o ON l.order_id = o.id
LEFT JOIN shop_products p ON l.product_id = p.id
WHERE status_id IN (SELECT id FROM shop_order_statuses WHERE name = 'new')
GROUP BY ALL
