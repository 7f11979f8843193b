SELECT ts AS fecha, turno, grupo, nodo, indicador, valor
FROM samples LEFT JOIN node_groups USING (nodo) LEFT JOIN on_duty USING (week_hour)
QUALIFY row_number() OVER (
    PARTITION BY nodo, indicador, ts, turno ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
