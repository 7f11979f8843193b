WITH pauses AS (
    SELECT nodo, week_hour, ts AS last_seen, lead(ts) OVER (PARTITION BY nodo ORDER BY ts) AS resumed_at,
           date_diff('second', ts, coalesce(resumed_at, TIMESTAMP '2025-10-28 20:00:00')) AS seconds
    FROM (SELECT DISTINCT nodo, ts, week_hour FROM samples)
    WHERE ts >= TIMESTAMP '2025-10-21 20:00:00' AND ts < TIMESTAMP '2025-10-28 20:00:00'
)
SELECT nodo, last_seen, resumed_at, seconds, coalesce(grupo, 'Sin Asignar') AS grupo, coalesce(turnos, []) AS turnos
FROM pauses LEFT JOIN node_groups USING (nodo) LEFT JOIN duty_lists USING (week_hour)
WHERE seconds > 7200
