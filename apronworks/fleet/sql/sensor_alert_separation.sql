-- The area under each sensor's ROC curve, from the sum of the alerts' mid-ranks.
WITH ranked AS (
    SELECT sensor, status IN ('WARNING', 'CRITICAL') AS alert,
           (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
    FROM sensor_values
    WHERE value IS NOT NULL AND status IN ('NORMAL', 'ADVISORY', 'WARNING', 'CRITICAL')
    WINDOW by_value AS (PARTITION BY sensor ORDER BY value)
)
SELECT sensor, count(*) FILTER (alert) AS positives, count(*) FILTER (NOT alert) AS negatives,
       (avg(mid_rank) FILTER (alert) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM (SELECT DISTINCT sensor FROM sensor_values) LEFT JOIN ranked USING (sensor)
GROUP BY sensor
