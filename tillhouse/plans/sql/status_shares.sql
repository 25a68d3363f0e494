WITH counts AS (
    SELECT status_id, count(*) AS n, sum(count(*)) OVER ()::BIGINT AS whole
    FROM shop_orders
    GROUP BY status_id
)
SELECT status_id, ((20000 * n + whole) // (2 * whole) * 0.01)::DECIMAL(5, 2) AS share_pct
FROM counts
