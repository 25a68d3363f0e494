WITH totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
    FROM shop_order_items
    GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
           AS sales_date
    FROM shop_orders
), daily AS (
    SELECT sales_date, count(o.id) AS orders_count, coalesce(sum(order_total), 0) AS revenue
    FROM days
    LEFT JOIN shop_orders o ON o.order_date = sales_date
    LEFT JOIN totals t ON t.order_id = o.id
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (ORDER BY sales_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (ORDER BY sales_date) AS revenue_to_date,
       (SELECT revenue FROM daily earlier WHERE earlier.sales_date = daily.sales_date - 364)
           AS revenue_year_ago
FROM daily
