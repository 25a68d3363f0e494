SELECT id AS customer_id, (created_at AT TIME ZONE 'UTC')::DATE AS signup_date FROM shop_customers
