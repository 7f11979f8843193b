SELECT CAST(ts - INTERVAL 2 HOUR AS DATE) AS window_day, fecha, turno, grupo, nodo, indicador,
       min(valor) FILTER (isfinite(valor)) AS min, avg(valor) FILTER (isfinite(valor)) AS avg,
       max(valor) FILTER (isfinite(valor)) AS max, count(*) FILTER (isfinite(valor)) AS count
FROM (
    SELECT DISTINCT fecha AS ts, hour_label AS fecha, coalesce(turno, 'Sin Asignar') AS turno,
           coalesce(grupo, 'Sin Asignar') AS grupo, nodo, indicador, valor
    FROM speed_rows
    WHERE indicador IS NOT NULL AND hour_label <= (SELECT max(fecha) FROM dated_rows)
)
ANTI JOIN batch_store USING (fecha, nodo, indicador)
GROUP BY ALL
