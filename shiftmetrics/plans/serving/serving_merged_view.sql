WITH recent AS (
    SELECT DISTINCT * REPLACE (coalesce(turno, 'Sin Asignar') AS turno, coalesce(grupo, 'Sin Asignar') AS grupo)
    FROM speed_rows
    WHERE indicador IS NOT NULL AND hour_label > (SELECT coalesce(max(fecha), '') FROM dated_rows)
)
SELECT fecha, turno, grupo, nodo, indicador, min, avg, max, count, 'batch' AS layer FROM compact_rows
UNION ALL
SELECT hour_label, turno, grupo, nodo, indicador, min(finite), avg(finite), max(finite), count(finite), 'speed'
FROM (SELECT *, CASE WHEN isfinite(valor) THEN valor END AS finite FROM recent)
GROUP BY hour_label, turno, grupo, nodo, indicador
