SELECT l.id AS line_id, order_id, order_date, s.name AS status, customer_id, country, product_id,
       p.name AS product_name, k.name AS category, quantity, unit_price,
       quantity * unit_price::DECIMAL(38, 2) AS line_amount
FROM shop_order_items l
LEFT JOIN shop_orders o ON l.order_id = o.id
LEFT JOIN shop_order_statuses s ON o.status_id = s.id
LEFT JOIN shop_customers c ON o.customer_id = c.id
LEFT JOIN shop_products p ON l.product_id = p.id
LEFT JOIN shop_categories k ON p.category_id = k.id
