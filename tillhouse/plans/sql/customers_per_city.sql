SELECT country, city, count(*) AS customers_count FROM shop_customers GROUP BY ALL
