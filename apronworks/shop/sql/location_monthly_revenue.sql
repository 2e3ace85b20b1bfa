-- Monthly orders, buyers and money of each store.
SELECT location_id, CAST(date_trunc('month', order_date) AS DATE) AS month, location_name,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS buyers,
       count(customer_id) FILTER (customer_order_number = 1) AS first_orders,
       CAST(sum(subtotal) AS DECIMAL(26, 2)) AS revenue,
       CAST(sum(tax_paid) AS DECIMAL(26, 2)) AS tax_paid,
       CAST(sum(order_cost) AS DECIMAL(26, 2)) AS order_cost
FROM orders_mart LEFT JOIN locations USING (location_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
