SELECT product_id, name, total_qty
FROM (SELECT product_id, sum(quantity)::BIGINT AS total_qty FROM shop_order_items GROUP BY ALL)
JOIN shop_products ON product_id = id
ORDER BY total_qty DESC, product_id
LIMIT 5
