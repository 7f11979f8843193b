SELECT nodo, turno, count(*) AS stored_rows, count(valor) AS stored_values, min(ts) AS first_fecha, max(ts) AS last_fecha
FROM samples LEFT JOIN on_duty USING (week_hour)
GROUP BY nodo, turno
