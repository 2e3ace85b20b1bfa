-- Aircraft per tier, beside the fleet's total and mean.
SELECT cost_tier, count(*) AS aircraft_count,
       (SELECT CAST(sum(annual_maintenance_cost) AS BIGINT) FROM maintenance_costs) AS fleet_total_cost,
       (SELECT avg(annual_maintenance_cost) FROM maintenance_costs) AS mean_cost_per_aircraft
FROM maintenance_costs
GROUP BY cost_tier
