-- Registered customers with their lifetime figures.
SELECT * REPLACE (coalesce(customer_type, 'new') AS customer_type)
FROM stg_customers LEFT JOIN customer_order_summary USING (customer_id)
