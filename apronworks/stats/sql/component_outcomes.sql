-- Each registered component's outcome, labelled at the median critical count.
SELECT component_id, component_type, maintenance_protocol, critical_count,
       critical_count + warning_count AS any_failure, avg_severity, max_severity,
       median(critical_count) OVER () AS threshold,
       CAST(critical_count >= threshold AS INTEGER) AS failed
FROM component_features
