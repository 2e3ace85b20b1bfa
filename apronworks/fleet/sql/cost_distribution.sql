-- Box-plot figures of cost per tier.
WITH boxed AS (
    SELECT cost_tier, CAST(annual_maintenance_cost AS DOUBLE) AS cost,
           quantile_cont(cost, 0.25) OVER tier AS q1,
           quantile_cont(cost, 0.5) OVER tier AS median,
           quantile_cont(cost, 0.75) OVER tier AS q3,
           cost BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM maintenance_costs
    WINDOW tier AS (PARTITION BY cost_tier)
)
SELECT cost_tier, count(*) AS aircraft_count, q1, median, q3,
       least(min(cost) FILTER (inside), q1) AS whisker_low,
       greatest(max(cost) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM boxed
GROUP BY cost_tier, q1, median, q3
