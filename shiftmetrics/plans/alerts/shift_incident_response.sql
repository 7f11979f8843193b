WITH filed AS (
    SELECT * FROM tickets WHERE nodo IS NOT NULL AND coalesce(opened_at < closed_at, true)
),
beginnings AS (
    SELECT DISTINCT nodo, opened_at AS began FROM filed AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM filed AS other
        WHERE other.nodo = own.nodo AND other.opened_at < own.opened_at
          AND coalesce(other.closed_at > own.opened_at, true))
),
incidents AS (
    SELECT filed.nodo, began, count(*) AS reports, (isodow(began) - 1) * 24 + hour(began) AS week_hour,
           CASE WHEN count(closed_at) = count(*) THEN max(closed_at) END AS ended,
           (floor(epoch(ended)) - floor(epoch(began))) / 60 AS minutes
    FROM filed ASOF JOIN beginnings ON filed.nodo = beginnings.nodo AND opened_at >= began
    GROUP BY filed.nodo, began
),
roster AS (
    SELECT h AS week_hour, coalesce(turno, 'Sin Asignar') AS turno
    FROM range(168) AS week(h) LEFT JOIN on_duty ON on_duty.week_hour = h
),
turn_ends AS (
    SELECT turno, week_hour, min(n) AS hours_left
    FROM roster AS own, range(1, 168) AS later(n)
    WHERE NOT EXISTS (SELECT 1 FROM roster WHERE turno = own.turno AND week_hour = (own.week_hour + n) % 168)
    GROUP BY ALL
)
SELECT turno, coalesce(grupo, 'Sin Asignar') AS grupo, count(*) AS incidents,
       CAST(sum(reports) AS BIGINT) AS tickets, count(*) FILTER (ended IS NULL) AS still_open,
       count(*) FILTER (coalesce(ended, (SELECT max(greatest(opened_at, closed_at)) FROM tickets))
                        > date_trunc('hour', began) + to_hours(hours_left)) AS handed_over,
       avg(minutes) AS mean_minutes, max(minutes) AS longest_minutes
FROM incidents
LEFT JOIN node_groups USING (nodo)
JOIN roster USING (week_hour)
LEFT JOIN turn_ends USING (turno, week_hour)
GROUP BY 1, 2
