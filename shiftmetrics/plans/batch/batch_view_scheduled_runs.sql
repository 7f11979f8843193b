-- The last run of each window day decides what the view holds for it.
WITH runs(window_day, run_time) AS (
    VALUES (DATE '2025-10-23', TIMESTAMP '2025-10-25 01:59:59'),
           (DATE '2025-10-24', TIMESTAMP '2025-10-25 02:00:00'),
           (DATE '2025-10-26', TIMESTAMP '2025-10-27 02:30:00')
),
seen AS (
    SELECT * FROM samples JOIN runs USING (window_day) WHERE msg_time <= run_time
)
SELECT window_day, fecha, coalesce(turno, 'Sin Asignar') AS turno, coalesce(grupo, 'Sin Asignar') AS grupo,
       seen.nodo, indicador, min(valor) AS min, avg(valor) AS avg, max(valor) AS max, count(valor) AS count
FROM seen
ASOF LEFT JOIN node_updates ON seen.nodo = node_updates.nodo AND run_time >= node_updates.msg_time
LEFT JOIN on_duty ON seen.week_hour = on_duty.week_hour AND known_since <= run_time
GROUP BY ALL
