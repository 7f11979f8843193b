SELECT nodo, indicador, slot, arg_max(valor, ts) AS valor, CAST(date_diff('second', max(ts), slot) AS INT) AS age_seconds
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) + to_minutes(unnest([0, 15, 30, 45, 60])) AS slot FROM readings)
WHERE slot - INTERVAL 1 HOUR < ts AND ts <= slot
GROUP BY nodo, indicador, slot
