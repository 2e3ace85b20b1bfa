-- The product-limit estimate at each failure.
WITH events AS (
    SELECT component_type, days,
           (SELECT count(*) FROM survival_subjects other
            WHERE other.component_type = s.component_type AND other.days >= s.days) AS at_risk,
           count(*) AS failures
    FROM survival_subjects s
    WHERE censored = 0
    GROUP BY component_type, days
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY component_type ORDER BY days) AS survival_prob
FROM events
