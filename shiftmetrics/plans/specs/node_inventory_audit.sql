SELECT nodo, grupo, count(ts) AS samples, count(DISTINCT indicador) AS indicators, max(msg_time) AS last_heard,
       CASE WHEN count(ts) = 0 THEN 'silent' WHEN count(node_groups.nodo) = 0 THEN 'unknown'
            WHEN grupo IS NULL THEN 'no_group' ELSE 'ok' END AS status
FROM samples FULL JOIN node_groups USING (nodo)
GROUP BY nodo, grupo
