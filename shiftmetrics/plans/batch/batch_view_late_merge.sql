SELECT fecha, turno, grupo, nodo, indicador,
       CASE WHEN bool_and(late) THEN 'insert' ELSE 'update' END AS action, count(*) FILTER (late) AS late_samples,
       min(valor) AS min, avg(valor) AS avg, max(valor) AS max, count(valor) AS count
FROM (SELECT *, msg_time > window_day + INTERVAL 26 HOUR AS late FROM labelled_samples)
GROUP BY fecha, turno, grupo, nodo, indicador
HAVING bool_or(late)
