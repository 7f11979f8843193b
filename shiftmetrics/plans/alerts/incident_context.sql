SELECT ticket_id, indicador, nodo, count(*) FILTER (during) AS samples, avg(valor) FILTER (during) AS avg_during,
       max(valor) FILTER (during) AS max_during,
       avg(valor) FILTER (ts >= opened_at - INTERVAL 24 HOUR AND ts < opened_at) AS avg_before
FROM (
    SELECT *, ts >= opened_at AND ts < coalesce(closed_at, TIMESTAMP '2025-10-28 20:00:00') AS during
    FROM tickets JOIN readings USING (nodo)
)
GROUP BY ticket_id, indicador, nodo
HAVING bool_or(during)
