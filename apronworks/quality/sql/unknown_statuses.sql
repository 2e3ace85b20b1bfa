-- Statuses outside the accepted four.
SELECT status AS value, count(*) AS n
FROM raw_telemetry
WHERE NOT status IN ('NORMAL', 'ADVISORY', 'WARNING', 'CRITICAL')
GROUP BY ALL
