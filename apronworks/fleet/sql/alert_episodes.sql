-- Runs of alerts: within one, the step and the alert's own number rise together.
WITH runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY component_id ORDER BY step) AS run
    FROM status_steps
    WHERE status IN ('WARNING', 'CRITICAL')
), episodes AS (
    SELECT component_id,
           row_number() OVER (PARTITION BY component_id ORDER BY run) AS episode_number,
           min(reading_timestamp) AS started_at,
           max(reading_timestamp) AS last_alert_at,
           count(*) AS alerts,
           count(*) FILTER (status = 'CRITICAL') AS criticals,
           max(alert_severity_score) AS max_severity,
           last(next_time ORDER BY step) AS recovered_at
    FROM runs
    GROUP BY component_id, run
)
SELECT *,
       date_diff('microsecond', lag(recovered_at) OVER series, started_at) / 3.6e9 AS hours_since_previous
FROM episodes
WINDOW series AS (PARTITION BY component_id ORDER BY episode_number)
