WITH points AS (
    SELECT product_id, changed_at, arg_max(price, change_id) AS price
    FROM price_changes
    WHERE price IS NOT NULL
    GROUP BY ALL
), openings AS (
    SELECT * FROM points
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY changed_at)
)
SELECT product_id, (row_number() OVER history)::INT AS version_no, price, changed_at AS valid_from,
       lead(changed_at) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY product_id ORDER BY changed_at)
