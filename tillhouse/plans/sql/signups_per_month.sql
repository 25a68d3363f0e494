SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS signups
FROM shop_customers
GROUP BY ALL
