SELECT id AS product_id, price, round(price * 1.0842, 2)::DECIMAL(12, 2) AS converted_price
FROM shop_products
