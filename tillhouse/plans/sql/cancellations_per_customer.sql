SELECT customer_id, count(*) AS orders_count,
       count(*) FILTER (s.name = 'cancelled') AS cancelled_orders
FROM shop_orders o
JOIN shop_order_statuses s ON o.status_id = s.id
GROUP BY ALL
