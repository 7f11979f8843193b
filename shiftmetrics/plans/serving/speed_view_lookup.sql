SELECT * EXCLUDE (hour_label) FROM speed_rows
WHERE nodo = 'puerta00' AND date_trunc('minute', fecha) = TIMESTAMP '2025-10-20 22:00:00'
