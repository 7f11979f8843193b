WITH speed AS (
    SELECT hour_label AS fecha, nodo, indicador, min(valor) AS min, avg(valor) AS avg, max(valor) AS max, count(*) AS count
    FROM (SELECT DISTINCT * EXCLUDE (turno, grupo) FROM speed_rows WHERE indicador IS NOT NULL AND isfinite(valor))
    GROUP BY hour_label, nodo, indicador
)
SELECT fecha, nodo, indicador, batch.count AS batch_count, batch.avg AS batch_avg,
       speed.count AS speed_count, speed.avg AS speed_avg,
       CASE WHEN speed.count IS NULL THEN 'batch_only'
            WHEN batch.count IS NULL THEN 'speed_only'
            WHEN batch.count = speed.count AND batch.min = speed.min AND batch.max = speed.max THEN 'match'
            ELSE 'differs' END AS status
FROM trusted_rows AS batch FULL JOIN speed USING (fecha, nodo, indicador)
WHERE fecha IN (SELECT fecha FROM trusted_rows INTERSECT SELECT fecha FROM speed)
