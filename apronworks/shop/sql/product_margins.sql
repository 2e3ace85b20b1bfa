-- Monthly units, revenue, cost and margin of each known product.
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) AS units, count(DISTINCT order_id) AS order_count,
       CAST(sum(product_price) AS DECIMAL(26, 2)) AS revenue,
       CAST(sum(supply_cost) AS DECIMAL(26, 2)) AS supply_cost,
       CAST(sum(product_price - supply_cost) AS DECIMAL(26, 2)) AS margin
FROM order_items_mart SEMI JOIN products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
