SELECT ts AS fecha, turno, grupo, nodo, indicador, valor
FROM samples LEFT JOIN node_groups USING (nodo) LEFT JOIN on_duty USING (week_hour)
