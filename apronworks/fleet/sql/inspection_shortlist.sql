-- Each operator's ten components with the most CRITICAL readings.
SELECT operator,
       CAST(row_number() OVER riskiest AS INTEGER) AS position,
       component_id, component_type, aircraft_id, model, critical_count, warning_count,
       max_severity, annual_maintenance_cost
FROM component_features
JOIN stg_aircraft USING (aircraft_id)
LEFT JOIN maintenance_costs USING (aircraft_id)
WHERE critical_count > 0 AND operator IS NOT NULL
WINDOW riskiest AS (
    PARTITION BY operator ORDER BY critical_count DESC, warning_count DESC, component_id
)
QUALIFY position <= 10
