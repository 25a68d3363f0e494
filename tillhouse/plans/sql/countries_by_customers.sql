SELECT country, count(*) AS customers_count
FROM shop_customers
GROUP BY ALL
ORDER BY customers_count DESC, country
