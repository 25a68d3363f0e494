SELECT category_id, any_value(k.name) AS category, count(*) AS products_count
FROM shop_products p
JOIN shop_categories k ON p.category_id = k.id
GROUP BY category_id
