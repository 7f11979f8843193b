WITH delays AS (
    SELECT nodo, list_sort(list(CAST(floor(epoch(msg_time)) - epoch(ts) AS BIGINT))) AS sorted FROM samples GROUP BY nodo
),
corrected AS (
    SELECT nodo, indicador, grupo, valor, fecha AS stated,
           CASE WHEN len(sorted) >= 10 THEN -sorted[(len(sorted) + 1) // 2] ELSE 0 END AS offset_seconds,
           make_timestamp(epoch_us(ts) - offset_seconds * 1000000) AS moment,
           strftime(moment, '%Y-%m-%dT%H:00') AS restated
    FROM grouped_samples JOIN delays USING (nodo)
)
SELECT restated AS fecha, coalesce(turno, 'Sin Asignar') AS turno, grupo, nodo, indicador,
       min(valor) AS min, avg(valor) AS avg, max(valor) AS max, count(valor) AS count,
       offset_seconds, count(*) FILTER (restated <> stated) AS moved
FROM corrected LEFT JOIN on_duty ON week_hour = (isodow(moment) - 1) * 24 + hour(moment)
GROUP BY ALL
