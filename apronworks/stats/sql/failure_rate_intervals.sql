-- Failure rates with 95% Wilson intervals.
WITH rates AS (
    SELECT maintenance_protocol, component_type, count(*) AS n,
           count(*) FILTER (failed = 1) AS failures, avg(failed) AS p, 1.959963984540054e0 AS z
    FROM component_outcomes
    WHERE maintenance_protocol IS NOT NULL AND component_type IS NOT NULL
    GROUP BY maintenance_protocol, component_type
), spreads AS (
    SELECT *, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS spread FROM rates
)
SELECT maintenance_protocol, component_type, n, failures, p AS failure_rate,
       if(failures = 0, 0, (p + z * z / (2 * n) - spread) / (1 + z * z / n)) AS ci_low,
       if(failures = n, 1, (p + z * z / (2 * n) + spread) / (1 + z * z / n)) AS ci_high,
       p - ci_low AS error_low,
       ci_high - p AS error_high
FROM spreads
