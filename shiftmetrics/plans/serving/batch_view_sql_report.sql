SELECT turno, grupo, count(*) AS view_rows, count(DISTINCT nodo) AS nodes, count(DISTINCT fecha) AS hours,
       CAST(sum(count) AS BIGINT) AS samples, min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM batch_store
GROUP BY turno, grupo
