-- One step per failed component.
SELECT component_id, component_type, months_to_failure,
       1 - row_number() OVER (of_type ORDER BY months_to_failure NULLS LAST, component_id)
           / count(*) OVER of_type AS survival_prob
FROM component_survival
WHERE censored = 0 AND component_type IS NOT NULL
WINDOW of_type AS (PARTITION BY component_type)
