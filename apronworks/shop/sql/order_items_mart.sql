-- Items with their order date, product details and supply cost.
SELECT item.*, order_date, product_name, product_price, is_food_item, is_drink_item,
       (SELECT CAST(sum(s.supply_cost) AS DECIMAL(26, 2)) FROM supplies s
        WHERE s.product_id = item.product_id) AS supply_cost
FROM stg_order_items item
LEFT JOIN stg_orders USING (order_id)
LEFT JOIN products USING (product_id)
