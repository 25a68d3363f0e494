SELECT l.id AS line_id, order_id, product_id, quantity, p.price AS unit_price
FROM shop_order_items l
LEFT JOIN shop_products p ON l.product_id = p.id
