-- The supply dimension.
SELECT md5(id || '-' || coalesce(sku, '_dbt_utils_surrogate_key_null_')) AS supply_uuid,
       id AS supply_id, sku AS product_id, name AS supply_name,
       CAST(cost * 0.01 AS DECIMAL(16, 2)) AS supply_cost,
       perishable AS is_perishable_supply
FROM raw_supplies
