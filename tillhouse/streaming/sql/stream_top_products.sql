WITH lines AS (
    SELECT DISTINCT id, order_id, product_id, quantity, unit_price, added_at
    FROM incoming_lines
    WHERE COLUMNS(*) IS NOT NULL
), sold AS (
    SELECT (added_at AT TIME ZONE 'UTC')::DATE + ahead::INT AS last_day, product_id,
           sum(quantity)::BIGINT AS units_sold
    FROM lines, range(7) days(ahead)
    GROUP BY ALL
)
SELECT last_day,
       row_number() OVER (PARTITION BY last_day ORDER BY units_sold DESC, product_id)::INT AS place,
       product_id, units_sold
FROM sold
QUALIFY place <= 10
