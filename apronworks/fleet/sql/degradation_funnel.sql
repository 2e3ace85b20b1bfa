-- Components ever seen in each status. Whole-number division rounds the rates half up exactly.
SELECT component_type,
       count(DISTINCT component_id) FILTER (status = 'NORMAL') AS normal_count,
       count(DISTINCT component_id) FILTER (status = 'ADVISORY') AS advisory_count,
       count(DISTINCT component_id) FILTER (status = 'WARNING') AS warning_count,
       count(DISTINCT component_id) FILTER (status = 'CRITICAL') AS critical_count,
       (20000 * advisory_count // nullif(normal_count, 0) + 1) // 2 / 1e4 AS normal_to_advisory_rate,
       (20000 * warning_count // nullif(advisory_count, 0) + 1) // 2 / 1e4 AS advisory_to_warning_rate,
       (20000 * critical_count // nullif(warning_count, 0) + 1) // 2 / 1e4 AS warning_to_critical_rate
FROM stg_telemetry
GROUP BY component_type
