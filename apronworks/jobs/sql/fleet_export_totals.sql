-- The rows and control total of each fleet export.
WITH exports(export_name, row_count, total) AS (
    SELECT 'fleet_health_daily', count(*), sum(total_components_monitored) FROM fleet_health_daily
    UNION ALL SELECT 'degradation_funnel', count(*), sum(critical_count) FROM degradation_funnel
    UNION ALL SELECT 'component_survival', count(*), sum(days_to_failure) FROM component_survival
    UNION ALL SELECT 'maintenance_costs', count(*), sum(annual_maintenance_cost) FROM maintenance_costs
    UNION ALL SELECT 'maintenance_experiment', count(*), sum(total_components) FROM maintenance_experiment
    UNION ALL SELECT 'high_risk_components', count(*), sum(warning_count) FROM high_risk_components
)
SELECT export_name, row_count, CAST(coalesce(total, 0) AS BIGINT) AS control_total FROM exports
