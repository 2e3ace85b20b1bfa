-- Numeric features with their gaps filled by the median.
WITH filled AS (
    SELECT component_id,
           CAST(coalesce(total_readings, median(total_readings) OVER ()) AS DOUBLE) AS total_readings,
           CAST(coalesce(avg_severity, median(avg_severity) OVER ()) AS DOUBLE) AS avg_severity,
           CAST(coalesce(max_severity, median(max_severity) OVER ()) AS DOUBLE) AS max_severity,
           CAST(coalesce(min_severity, median(min_severity) OVER ()) AS DOUBLE) AS min_severity,
           CAST(coalesce(std_severity, median(std_severity) OVER ()) AS DOUBLE) AS std_severity,
           CAST(coalesce(avg_pressure, median(avg_pressure) OVER ()) AS DOUBLE) AS avg_pressure,
           CAST(coalesce(avg_temp, median(avg_temp) OVER ()) AS DOUBLE) AS avg_temp,
           CAST(coalesce(recency_days, median(recency_days) OVER ()) AS DOUBLE) AS recency_days,
           list_count([
               f.total_readings, f.avg_severity, f.max_severity, f.min_severity, f.std_severity,
               f.avg_pressure, f.avg_temp, f.recency_days
           ]) AS known
    FROM component_features f
)
SELECT * EXCLUDE (known),
       CAST(list_count([*COLUMNS(* EXCLUDE (component_id, known))]) - known AS INTEGER) AS filled_count
FROM filled
