SELECT dimension, name, count(*) AS samples
FROM (SELECT 'nodo' AS dimension, nodo AS name FROM samples UNION ALL SELECT 'indicador', indicador FROM samples)
GROUP BY dimension, name
HAVING count(*) >= 0.0045 * (SELECT count(*) FROM samples)
