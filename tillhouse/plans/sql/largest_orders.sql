SELECT order_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
FROM shop_order_items
GROUP BY ALL
ORDER BY order_total DESC, order_id
LIMIT 20
