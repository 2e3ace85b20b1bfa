-- The model input in long form.
SELECT component_id, feature, coalesce(value, 0) AS value
FROM imputed_features
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (component_id, filled_count))))
UNION ALL
SELECT component_id, category || '_' || level, 1
FROM stg_components UNPIVOT (level FOR category IN (component_type, maintenance_protocol, aircraft_id))
QUALIFY level > min(level) OVER (PARTITION BY category)
