WITH kept AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_changes WHERE status_id IS NOT NULL)
    QUALIFY status_id IS DISTINCT FROM
            lag(status_id) OVER (PARTITION BY order_id ORDER BY changed_at, event_id)
), moves AS (
    SELECT order_id, lag(status_id) OVER history AS from_status_id, status_id AS to_status_id,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER history)) / 1e6 AS seconds
    FROM kept
    WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, event_id)
)
SELECT from_status_id, to_status_id, count(*) AS moves, count(DISTINCT order_id) AS orders_count,
       avg(seconds) AS mean_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM moves
WHERE from_status_id IS NOT NULL
GROUP BY ALL
