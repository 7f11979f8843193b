SELECT fecha, coalesce(grupo, 'Sin Asignar') AS grupo, indicador, count(DISTINCT samples.nodo) AS nodes,
       min(valor) AS min, avg(valor) AS avg, max(valor) AS max, count(valor) AS count
FROM samples ASOF LEFT JOIN node_updates ON samples.nodo = node_updates.nodo AND ts >= node_updates.msg_time
GROUP BY ALL
