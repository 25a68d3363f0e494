WITH known AS (
    SELECT order_id, changed_at, s.name = 'new' AS is_new
    FROM order_changes
    JOIN shop_order_statuses s ON status_id = s.id
), waits AS (
    SELECT *, (SELECT min(changed_at) FROM known
               WHERE known.order_id = o.order_id AND NOT is_new AND changed_at >= opened_at)
           AS moved_at
    FROM (SELECT order_id, min(changed_at) AS opened_at FROM known WHERE is_new GROUP BY ALL) o
)
SELECT * FROM waits
WHERE coalesce(moved_at, (SELECT max(changed_at) FROM known)) > opened_at + INTERVAL 24 HOUR
