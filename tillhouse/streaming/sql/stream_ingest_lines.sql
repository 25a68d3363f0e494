WITH lines AS (
    SELECT id, order_id, product_id, quantity, unit_price, added_at, min(row_no) AS first_row
    FROM incoming_lines
    GROUP BY ALL
), screened AS (
    SELECT *, CASE WHEN id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
                        OR unit_price IS NULL THEN 'null_value'
                   WHEN order_id NOT IN (SELECT id FROM shop_orders) THEN 'unknown_order'
                   WHEN product_id NOT IN (SELECT id FROM shop_products) THEN 'unknown_product'
                   WHEN id IN (SELECT id FROM shop_order_items) THEN 'id_taken' END AS flaw
    FROM lines
)
SELECT id, order_id, product_id, quantity, unit_price, added_at,
       coalesce(flaw, if(first_row = min(first_row) OVER (PARTITION BY id, flaw),
                         'accepted', 'id_taken')) AS outcome
FROM screened
