SELECT id AS line_id, CASE WHEN quantity < 0 THEN -quantity::BIGINT END AS returned_units
FROM shop_order_items
