WITH known AS (
    SELECT *, (changed_at AT TIME ZONE 'UTC')::DATE AS day
    FROM order_changes
    WHERE status_id IN (SELECT id FROM shop_order_statuses)
), stays AS (
    SELECT status_id, day AS since,
           lead(day) OVER (PARTITION BY order_id ORDER BY changed_at, event_id) AS until
    FROM known
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS backlog_date
    FROM known
)
SELECT backlog_date, s.id AS status_id, s.name AS status,
       (SELECT count(*) FROM stays
        WHERE stays.status_id = s.id AND since <= backlog_date
          AND backlog_date < coalesce(until, 'infinity')) AS orders_count
FROM days, shop_order_statuses s
