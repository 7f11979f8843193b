SELECT window_day, fecha, turno, grupo, nodo, indicador, min, avg, max, count, copies
FROM compact_rows
