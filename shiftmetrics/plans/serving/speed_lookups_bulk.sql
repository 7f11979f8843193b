WITH asked AS (
    SELECT request_id, nodo,
           CASE WHEN nodo IS NOT NULL AND strftime(moment, '%Y-%m-%dT%H:%M') = fecha AND year(moment) BETWEEN 1 AND 9999
                THEN epoch_ms(moment) END AS from_ms
    FROM (SELECT *, try_strptime(fecha, '%Y-%m-%dT%H:%M') AS moment FROM lookup_requests WHERE layer = 'speed')
)
SELECT request_id,
       CASE WHEN from_ms IS NULL THEN 'invalid' WHEN count(fecha) > 0 THEN 'found' ELSE 'empty' END AS status,
       from_ms, from_ms + 60000 AS to_ms, CASE WHEN from_ms IS NOT NULL THEN count(fecha) END AS row_count
FROM asked
LEFT JOIN speed_rows ON speed_rows.nodo = asked.nodo AND epoch_ms(date_trunc('minute', fecha)) = from_ms
GROUP BY request_id, from_ms
