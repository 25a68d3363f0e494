WITH winners AS (
    SELECT * FROM price_changes
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id, name, category_id, coalesce(w.price, p.price) AS price, p.price AS old_price, changed_at
FROM shop_products p
LEFT JOIN winners w ON w.product_id = p.id
