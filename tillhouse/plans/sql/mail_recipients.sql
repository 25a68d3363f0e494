SELECT id AS customer_id, name || ' <' || email || '>' AS recipient FROM shop_customers
