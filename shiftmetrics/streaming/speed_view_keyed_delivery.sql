SELECT msg_partition, msg_offset, coalesce(turno, '') AS shift_key,
       ts AS fecha, turno, grupo, samples.nodo, indicador, valor
FROM samples
ASOF LEFT JOIN node_updates ON samples.nodo = node_updates.nodo AND samples.msg_time >= node_updates.msg_time
LEFT JOIN on_duty ON samples.week_hour = on_duty.week_hour AND known_since <= samples.msg_time
