-- Madrid went from two hours ahead of UTC to one at 2025-10-26 01:00 UTC.
WITH local_samples AS (
    SELECT nodo, indicador, grupo, valor,
           ts + to_hours(CASE WHEN ts < TIMESTAMP '2025-10-26 01:00:00' THEN 2 ELSE 1 END) AS wall_clock
    FROM grouped_samples
)
SELECT strftime(wall_clock, '%Y-%m-%dT%H:00') AS fecha, coalesce(turno, 'Sin Asignar') AS turno, grupo, nodo, indicador,
       min(valor) AS min, avg(valor) AS avg, max(valor) AS max, count(valor) AS count
FROM local_samples
LEFT JOIN on_duty ON week_hour = (isodow(wall_clock) - 1) * 24 + hour(wall_clock)
WHERE wall_clock >= TIMESTAMP '2025-10-26 02:00:00' AND wall_clock < TIMESTAMP '2025-10-27 02:00:00'
GROUP BY ALL
