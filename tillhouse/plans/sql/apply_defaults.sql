SELECT row_no, name, email, city, if(country_given, country, 'Estonia') AS country, created_at
FROM incoming_customers
