-- One row per reading after the inbox has been merged.
WITH winners AS (
    SELECT l.* EXCLUDE (line_id, file_name, verdict), line_id AS source_line_id
    FROM telemetry_lines l JOIN telemetry_inbox USING (line_id)
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY delivered_at DESC, line_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT DISTINCT *, NULL FROM raw_telemetry ANTI JOIN winners USING (reading_id)
