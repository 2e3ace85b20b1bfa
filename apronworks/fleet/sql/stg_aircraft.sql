-- The aircraft registry with a typed install date.
SELECT aircraft_id, model, operator,
       CASE WHEN regexp_full_match(install_date, '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(install_date AS DATE) END AS install_date,
       total_flight_hours, maintenance_protocol, base_location
FROM raw_aircraft
