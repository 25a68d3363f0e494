SELECT id AS customer_id, name, city FROM shop_customers WHERE country = 'Estonia'
