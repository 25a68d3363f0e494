WITH closing AS (
    SELECT product_id, (changed_at AT TIME ZONE 'UTC')::DATE AS day,
           last(price ORDER BY changed_at, change_id) AS list_price
    FROM price_changes
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT l.id AS line_id, l.product_id, order_date, unit_price, list_price,
       quantity * (unit_price - list_price)::DECIMAL(38, 2) AS overpaid
FROM shop_order_items l
JOIN shop_orders o ON l.order_id = o.id
ASOF LEFT JOIN closing c ON l.product_id = c.product_id AND o.order_date >= c.day
WHERE unit_price IS DISTINCT FROM list_price
