SELECT id AS customer_id, name, country FROM shop_customers WHERE country <> 'Estonia'
