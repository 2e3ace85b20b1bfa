-- Orders with their item totals and their number in the customer's history.
SELECT *,
       count_food_items > 0 AS is_food_order,
       count_drink_items > 0 AS is_drink_order,
       row_number() OVER history AS customer_order_number
FROM stg_orders LEFT JOIN order_item_summary USING (order_id)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
