-- Mean and median days to the first alert.
SELECT component_type, avg(days_to_failure) AS mtbf_days, median(days_to_failure) AS median_days,
       count(days_to_failure) AS failure_count
FROM component_survival
WHERE censored = 0 AND component_type IS NOT NULL
GROUP BY ALL
