SELECT fecha, turno, grupo, nodo, indicador, valor FROM speed_rows
