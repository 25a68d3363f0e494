SELECT o.id AS order_id, customer_id, status_id, order_date, count(l.id) AS lines_count,
       count(DISTINCT product_id) AS products_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price::DECIMAL(38, 2)), 0) AS order_total
FROM shop_orders o
LEFT JOIN shop_order_items l ON l.order_id = o.id
GROUP BY ALL
