WITH gone_customers AS (
    SELECT id FROM shop_customers WHERE id IN (SELECT customer_id FROM delete_requests)
), gone_orders AS (
    SELECT id FROM shop_orders
    WHERE id IN (SELECT order_id FROM delete_requests)
       OR customer_id IN (SELECT id FROM gone_customers)
)
SELECT 'customers' AS table_name, id, 'requested' AS cause FROM gone_customers
UNION ALL
SELECT 'orders', id, if(id IN (SELECT order_id FROM delete_requests), 'requested', 'cascade')
FROM gone_orders
UNION ALL
SELECT 'order_items', id, 'cascade'
FROM shop_order_items WHERE order_id IN (SELECT id FROM gone_orders)
