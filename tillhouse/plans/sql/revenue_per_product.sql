SELECT product_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM shop_order_items
GROUP BY ALL
