-- Lifetime figures of every buyer.
SELECT customer_id, count(*) AS count_lifetime_orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(sum(subtotal) AS DECIMAL(26, 2)) AS lifetime_spend_pretax,
       CAST(sum(tax_paid) AS DECIMAL(26, 2)) AS lifetime_tax_paid,
       CAST(sum(order_total) AS DECIMAL(26, 2)) AS lifetime_spend,
       if(count(*) > 1, 'returning', 'new') AS customer_type
FROM stg_orders
WHERE customer_id IS NOT NULL
GROUP BY ALL
