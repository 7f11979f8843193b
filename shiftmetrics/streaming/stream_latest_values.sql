SELECT nodo, indicador, grupo, ts, valor
FROM samples LEFT JOIN node_groups USING (nodo)
WHERE valor IS NOT NULL AND ts <= msg_time + INTERVAL 600 SECOND
QUALIFY row_number() OVER (
    PARTITION BY nodo, indicador ORDER BY ts DESC, msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
