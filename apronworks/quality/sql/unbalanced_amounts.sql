-- Orders and customers whose amounts do not add up.
SELECT * REPLACE (CAST(difference AS DECIMAL(26, 2)) AS difference)
FROM (
    SELECT 'stg_orders' AS relation, 'total_less_tax' AS rule, order_id AS row_id,
           order_total - tax_paid - subtotal AS difference
    FROM stg_orders
    UNION ALL
    SELECT 'orders_mart', 'items_match_subtotal', order_id, order_items_subtotal - subtotal
    FROM orders_mart
    UNION ALL
    SELECT 'orders_mart', 'total_adds_up', order_id, order_total - (subtotal + tax_paid)
    FROM orders_mart
    UNION ALL
    SELECT 'customers_mart', 'lifetime_adds_up', customer_id,
           lifetime_spend_pretax + lifetime_tax_paid - lifetime_spend
    FROM customers_mart
)
WHERE difference <> 0
