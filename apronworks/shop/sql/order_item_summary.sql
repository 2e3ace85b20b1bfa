-- Item totals per order id.
SELECT order_id,
       CAST(sum(supply_cost) AS DECIMAL(26, 2)) AS order_cost,
       CAST(sum(product_price) AS DECIMAL(26, 2)) AS order_items_subtotal,
       count(*) FILTER (is_food_item) AS count_food_items,
       count(*) FILTER (is_drink_item) AS count_drink_items,
       count(*) AS count_order_items
FROM order_items_mart
GROUP BY ALL
