-- Distinct, dated readings in a known status, each beside the status before it and the next time.
SELECT *, lag(status) OVER series AS from_status, lead(reading_timestamp) OVER series AS next_time,
       row_number() OVER series AS step
FROM distinct_readings
WHERE component_id IS NOT NULL
  AND reading_timestamp IS NOT NULL
  AND status IN ('NORMAL', 'ADVISORY', 'WARNING', 'CRITICAL')
WINDOW series AS (PARTITION BY component_id ORDER BY reading_timestamp, reading_id)
