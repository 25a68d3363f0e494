SELECT status_id, count(DISTINCT customer_id) AS customers_count,
       count(DISTINCT order_date) AS days_count
FROM shop_orders
GROUP BY ALL
