SELECT id AS customer_id, lower(email) AS email FROM shop_customers
