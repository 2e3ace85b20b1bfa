-- The product dimension.
SELECT sku AS product_id, name AS product_name, type AS product_type,
       description AS product_description,
       CAST(price * 0.01 AS DECIMAL(16, 2)) AS product_price,
       type IS NOT DISTINCT FROM 'jaffle' AS is_food_item,
       type IS NOT DISTINCT FROM 'beverage' AS is_drink_item
FROM raw_products
