SELECT nodo AS servidor_nombre, node_groups.grupo AS servidor_grupo, max(msg_time) AS updated_at, count(*) AS records
FROM node_records JOIN node_groups USING (nodo)
GROUP BY nodo, node_groups.grupo
