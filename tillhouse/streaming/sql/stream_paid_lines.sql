SELECT DISTINCT row_no, event_id, order_id, product_id, quantity, added_at, changed_at AS paid_at
FROM incoming_lines
JOIN order_changes USING (order_id)
WHERE status_id IN (SELECT id FROM shop_order_statuses WHERE name = 'paid')
  AND abs(epoch_us(added_at) - epoch_us(changed_at)) <= 24 * 3600 * 1000000::BIGINT
