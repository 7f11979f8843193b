SELECT nodo, indicador, ts, len(sent) AS copies, sent[1] AS first_valor, sent[-1] AS last_valor,
       len([other FOR other IN sent IF other IS DISTINCT FROM sent[1]]) > 0 AS conflicting
FROM (SELECT nodo, indicador, ts, list(valor ORDER BY msg_time, msg_partition, msg_offset) AS sent FROM samples GROUP BY ALL)
WHERE len(sent) > 1
