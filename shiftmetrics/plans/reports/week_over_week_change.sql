SELECT later.nodo, later.indicador, count(*) AS hours, avg(later.avg) AS avg_now, avg(earlier.avg) AS avg_before,
       avg(later.avg) / nullif(avg(earlier.avg), 0) AS ratio
FROM trusted_rows AS later
JOIN trusted_rows AS earlier
  ON later.nodo = earlier.nodo AND later.indicador = earlier.indicador
 AND later.hour_start = earlier.hour_start + INTERVAL 168 HOUR
WHERE later.hour_start >= TIMESTAMP '2025-10-14 02:00:00' AND later.hour_start < TIMESTAMP '2025-10-21 02:00:00'
GROUP BY later.nodo, later.indicador
