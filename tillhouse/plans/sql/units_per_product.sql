SELECT product_id, sum(quantity)::BIGINT AS units_sold FROM shop_order_items GROUP BY ALL
