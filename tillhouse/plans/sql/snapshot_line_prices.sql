SELECT row_no, order_id, product_id, quantity, l.unit_price AS offered_price, p.price AS unit_price,
       quantity * p.price::DECIMAL(38, 2) AS line_amount
FROM incoming_lines l
LEFT JOIN shop_products p ON l.product_id = p.id
