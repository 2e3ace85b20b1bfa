-- The size and checks of each published fleet relation.
WITH published(relation, layer, row_count) AS (
    SELECT 'stg_telemetry', 'staging', count(*) FROM stg_telemetry
    UNION ALL SELECT 'stg_aircraft', 'staging', count(*) FROM stg_aircraft
    UNION ALL SELECT 'stg_components', 'staging', count(*) FROM stg_components
    UNION ALL SELECT 'sensor_trends', 'intermediate', count(*) FROM sensor_trends
    UNION ALL SELECT 'degradation_funnel', 'marts', count(*) FROM degradation_funnel
    UNION ALL SELECT 'component_survival', 'marts', count(*) FROM component_survival
    UNION ALL SELECT 'maintenance_experiment', 'marts', count(*) FROM maintenance_experiment
)
SELECT relation, layer, if(layer = 'marts', 'table', 'view') AS materialized, row_count,
       count(passed) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed
FROM published LEFT JOIN fleet_quality_report USING (relation)
GROUP BY relation, layer, row_count
