-- The mean of the daily ratios.
SELECT count(health_ratio) AS days, avg(health_ratio) AS mean_health_ratio FROM fleet_health_daily
