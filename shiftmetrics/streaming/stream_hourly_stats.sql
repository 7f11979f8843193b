SELECT fecha, turno, grupo, nodo, indicador,
       min(valor) AS min, avg(valor) AS avg, max(valor) AS max, count(valor) AS count
FROM labelled_samples
WHERE msg_time BETWEEN ts - INTERVAL 2 HOUR AND ts + INTERVAL 2 HOUR
GROUP BY ALL
