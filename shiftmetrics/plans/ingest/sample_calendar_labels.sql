SELECT msg_partition, msg_offset, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS fecha, strftime(ts, '%H:%M:%S') AS hora_legible,
       dayname(ts) AS day_of_week,
       ['lunes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado', 'domingo'][isodow(ts)] AS dia_de_la_semana,
       week_hour AS hora_actual_num
FROM samples
