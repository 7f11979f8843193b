SELECT epoch_ms(ts) // 1000 AS unix_seconds, fecha AS hour_label, strftime(ts, '%H:00:00') AS clock_hour,
       strftime(ts, '%H:%M:%S') AS clock_time, week_hour, count(*) AS samples
FROM samples
GROUP BY ts, fecha, week_hour
