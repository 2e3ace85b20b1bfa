-- The experiment per protocol.
SELECT maintenance_protocol,
       CAST(sum(critical_failures) AS BIGINT) AS critical_failures,
       CAST(sum(warnings) AS BIGINT) AS warnings,
       CAST(sum(total_components) AS BIGINT) AS total_components,
       avg(avg_severity) AS avg_severity,
       sum(critical_failures) / sum(total_components) AS failure_rate
FROM maintenance_experiment
WHERE maintenance_protocol IS NOT NULL
GROUP BY ALL
