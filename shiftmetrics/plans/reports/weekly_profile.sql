SELECT grupo, indicador, week_hour, count(*) AS node_hours, count(DISTINCT fecha) AS weeks, avg(avg) AS mean,
       quantile_cont(avg, 0.5) AS median, quantile_cont(avg, 0.95) AS p95, max(max) AS peak
FROM trusted_rows
GROUP BY grupo, indicador, week_hour
