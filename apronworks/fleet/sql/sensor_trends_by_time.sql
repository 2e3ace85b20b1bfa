-- Rolling figures over 7 and 14 days; a reading exactly that old is outside.
SELECT reading_id, component_id, reading_timestamp,
       avg(pressure_psi) OVER one_week AS pressure_7d_avg,
       avg(temp_c) OVER one_week AS temp_7d_avg,
       stddev_samp(alert_severity_score) OVER two_weeks AS severity_14d_std,
       date_diff(
           'minute',
           max(reading_timestamp) FILTER (status IN ('WARNING', 'CRITICAL')) OVER earlier,
           reading_timestamp
       ) AS minutes_since_last_alert
FROM distinct_readings
WHERE component_id IS NOT NULL AND reading_timestamp IS NOT NULL
WINDOW series AS (PARTITION BY component_id ORDER BY epoch_us(reading_timestamp)),
       one_week AS (series RANGE 7 * 86400000000 - 1 PRECEDING),
       two_weeks AS (series RANGE 14 * 86400000000 - 1 PRECEDING),
       earlier AS (series RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
