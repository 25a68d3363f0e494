SELECT status_id, count(*) AS orders_count FROM shop_orders GROUP BY ALL
