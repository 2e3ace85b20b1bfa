-- Failure and warning rates per protocol and type.
SELECT maintenance_protocol, component_type,
       critical_failures / total_components AS critical_rate,
       warnings / total_components AS warning_rate,
       avg_severity
FROM maintenance_experiment
