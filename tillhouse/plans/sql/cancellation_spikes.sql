WITH months AS (
    SELECT date_trunc('month', order_date) AS start, count(*) AS placed,
           count(*) FILTER (s.name = 'cancelled') AS lost
    FROM shop_orders o
    JOIN shop_order_statuses s ON o.status_id = s.id
    GROUP BY ALL
), compared AS (
    SELECT m.*, sum(b.placed)::BIGINT AS placed_before, sum(b.lost)::BIGINT AS lost_before
    FROM months m
    LEFT JOIN months b ON datediff('month', b.start, m.start) BETWEEN 1 AND 6
    GROUP BY ALL
)
SELECT strftime(start, '%Y-%m') AS month,
       ((20000 * lost + placed) // (2 * placed) * 0.01)::DECIMAL(5, 2) AS cancel_rate_pct,
       ((20000 * lost_before + placed_before) // (2 * placed_before) * 0.01)::DECIMAL(5, 2)
           AS baseline_pct,
       coalesce(lost > 0 AND lost * placed_before >= 2 * lost_before * placed, false) AS is_spike
FROM compared
