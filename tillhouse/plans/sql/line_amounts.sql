SELECT id AS line_id, order_id, quantity * unit_price::DECIMAL(38, 2) AS line_amount
FROM shop_order_items
