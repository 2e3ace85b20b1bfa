-- What was known of each component in the 90 days before each month, and whether a CRITICAL followed.
WITH cutoffs AS (
    SELECT CAST(unnest(generate_series(DATE '2023-04-01', DATE '2025-03-01', INTERVAL 1 MONTH)) AS DATE) AS cutoff
), near AS (
    SELECT component_id, cutoff, status, alert_severity_score, reading_timestamp < cutoff AS is_past
    FROM stg_telemetry JOIN cutoffs ON reading_timestamp >= cutoff - 90 AND reading_timestamp < cutoff + 30
)
SELECT component_id, cutoff,
       count(*) FILTER (is_past) AS total_readings,
       count(*) FILTER (is_past AND status = 'CRITICAL') AS critical_count,
       count(*) FILTER (is_past AND status = 'WARNING') AS warning_count,
       avg(alert_severity_score) FILTER (is_past) AS avg_severity,
       max(alert_severity_score) FILTER (is_past) AS max_severity,
       CAST(cutoff - install_date AS INTEGER) AS age_days,
       CAST(count(*) FILTER (NOT is_past AND status = 'CRITICAL') > 0 AS INTEGER) AS label,
       CASE WHEN cutoff >= DATE '2024-09-01' THEN 'test' ELSE 'train' END AS split
FROM near JOIN stg_components USING (component_id)
GROUP BY component_id, cutoff, install_date
HAVING bool_or(is_past)
