SELECT indicador, split_part(head, '-', 1) AS plugin,
       CASE WHEN contains(head, '-') THEN substr(head, strpos(head, '-') + 1) END AS plugin_instance,
       count(DISTINCT nodo) AS nodes, count(*) AS samples, count(*) - count(valor) AS null_values,
       min(valor) AS min, max(valor) AS max
FROM (SELECT *, split_part(indicador, '.', 1) AS head FROM samples)
GROUP BY indicador, head
