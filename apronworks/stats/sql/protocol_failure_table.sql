-- Observed and expected components for every protocol and label.
WITH known AS (
    SELECT * FROM component_outcomes WHERE maintenance_protocol IS NOT NULL
), grid AS (
    SELECT maintenance_protocol, unnest((SELECT list(DISTINCT failed) FROM known)) AS label
    FROM (SELECT DISTINCT maintenance_protocol FROM known)
)
SELECT maintenance_protocol, label AS failed,
       count(*) FILTER (known.failed = label) AS observed,
       count(*) * (SELECT avg(CAST(k.failed = label AS INTEGER)) FROM known k) AS expected
FROM grid JOIN known USING (maintenance_protocol)
GROUP BY maintenance_protocol, label
