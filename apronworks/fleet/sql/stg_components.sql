-- The component registry with a typed install date.
SELECT component_id, aircraft_id, component_type,
       CASE WHEN regexp_full_match(install_date, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(install_date AS DATE) END AS install_date,
       expected_life_hours, maintenance_protocol
FROM raw_components
