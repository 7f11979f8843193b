WITH expected AS (
    SELECT nodo, coalesce(grupo, 'Sin Asignar') AS grupo,
           unnest(range(TIMESTAMP '2025-10-22 02:00:00', TIMESTAMP '2025-10-28 02:00:00', INTERVAL 1 HOUR)) AS hour_start
    FROM node_groups
),
heard AS (
    SELECT DISTINCT nodo, date_trunc('hour', ts) AS hour_start, true AS up FROM samples
)
SELECT CAST(hour_start - INTERVAL 2 HOUR AS DATE) AS window_day, coalesce(turno, 'Sin Asignar') AS turno, grupo,
       count(*) AS expected_hours, count(up) AS up_hours, count(up) / count(*) AS availability
FROM expected
LEFT JOIN heard USING (nodo, hour_start)
LEFT JOIN on_duty ON week_hour = (isodow(hour_start) - 1) * 24 + hour(hour_start)
GROUP BY ALL
