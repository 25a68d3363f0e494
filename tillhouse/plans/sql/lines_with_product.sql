SELECT l.id AS line_id, product_id, name AS product_name, unit_price, price AS list_price
FROM shop_order_items l
JOIN shop_products p ON l.product_id = p.id
