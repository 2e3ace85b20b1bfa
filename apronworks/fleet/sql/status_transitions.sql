-- Moves from one status to the next.
SELECT component_type, from_status, status AS to_status,
       count(*) AS transitions,
       count(DISTINCT component_id) AS components,
       count(*) / sum(count(*)) OVER (PARTITION BY component_type, from_status) AS probability
FROM status_steps
WHERE from_status IS NOT NULL
GROUP BY component_type, from_status, status
