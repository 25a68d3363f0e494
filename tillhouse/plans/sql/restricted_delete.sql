WITH targets(table_name, id, found, uses) AS (
    SELECT 'products', product_id, product_id IN (SELECT id FROM shop_products),
           (SELECT count(*) FROM shop_order_items l WHERE l.product_id = r.product_id)
    FROM delete_requests r
    UNION
    SELECT 'categories', category_id, category_id IN (SELECT id FROM shop_categories),
           (SELECT count(*) FROM shop_products p WHERE p.category_id = r.category_id)
    FROM delete_requests r
    UNION
    SELECT 'order_statuses', status_id, status_id IN (SELECT id FROM shop_order_statuses),
           (SELECT count(*) FROM shop_orders o WHERE o.status_id = r.status_id)
    FROM delete_requests r
)
SELECT table_name, id,
       CASE WHEN NOT found THEN 'not_found' WHEN uses > 0 THEN 'refused' ELSE 'deleted' END
           AS outcome,
       if(found, uses, 0) AS blocking_rows
FROM targets
WHERE id IS NOT NULL
