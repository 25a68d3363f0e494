SELECT customer_id, count(*) AS orders_count FROM shop_orders GROUP BY ALL HAVING count(*) >= 10
