SELECT row_no,
       (SELECT greatest(max(id), 0) FROM shop_customers) + row_number() OVER (ORDER BY row_no)
           AS id,
       email
FROM incoming_customers
