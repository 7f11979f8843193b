SELECT fecha, turno, grupo, nodo, indicador, min(valor) AS min, avg(valor) AS avg, max(valor) AS max,
       count(valor) FILTER (taken_over) AS batch_count, count(valor) FILTER (NOT taken_over) AS speed_count
FROM (
    SELECT *, window_day BETWEEN DATE '2025-10-25' AND DATE '2025-10-27'
              AND msg_time <= window_day + INTERVAL 26 HOUR AS taken_over
    FROM labelled_samples
)
GROUP BY fecha, turno, grupo, nodo, indicador
