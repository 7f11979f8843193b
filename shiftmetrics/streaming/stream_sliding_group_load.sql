SELECT window_start, grupo, avg(valor) AS avg, max(valor) AS max, count(*) AS count
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM grouped_samples
    WHERE indicador = 'load.load.shortterm' AND valor IS NOT NULL
      AND msg_time BETWEEN ts - INTERVAL 2 HOUR AND ts + INTERVAL 2 HOUR
)
GROUP BY window_start, grupo
