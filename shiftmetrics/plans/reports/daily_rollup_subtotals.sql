SELECT window_day, indicador,
       CASE WHEN grupo IS NULL THEN 'cluster' WHEN nodo IS NULL THEN 'group' ELSE 'node' END AS level, grupo, nodo,
       min(min) AS min, sum(avg * count) / sum(count) AS avg, max(max) AS max, CAST(sum(count) AS BIGINT) AS count
FROM trusted_rows
GROUP BY window_day, indicador, ROLLUP (grupo, nodo)
