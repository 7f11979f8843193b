SELECT window_day, fecha, turno, grupo, nodo, indicador,
       min(valor) AS min, avg(valor) AS avg, max(valor) AS max, count(valor) AS count
FROM labelled_samples
GROUP BY ALL
