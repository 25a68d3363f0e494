WITH gone_customers AS (
    SELECT id FROM shop_customers WHERE id IN (SELECT customer_id FROM delete_requests)
), gone_orders AS (
    SELECT id FROM shop_orders
    WHERE id IN (SELECT order_id FROM delete_requests)
       OR customer_id IN (SELECT id FROM gone_customers)
), fates(table_name, id, gone) AS (
    SELECT 'customers', id, id IN (SELECT id FROM gone_customers) FROM shop_customers
    UNION ALL SELECT 'orders', id, id IN (SELECT id FROM gone_orders) FROM shop_orders
    UNION ALL SELECT 'order_items', id, order_id IN (SELECT id FROM gone_orders)
              FROM shop_order_items
)
SELECT table_name, count(*) FILTER (NOT gone) AS remaining_rows,
       count(*) FILTER (gone) AS deleted_rows,
       coalesce(sum(id) FILTER (NOT gone), 0)::DECIMAL(38, 0) AS remaining_id_sum
FROM (VALUES ('customers'), ('orders'), ('order_items')) names(table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
