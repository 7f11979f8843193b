SELECT nodo, fecha, grupo,
       avg(valor) FILTER (indicador = 'load.load.shortterm') AS "load",
       100 - avg(valor) FILTER (indicador GLOB 'cpu-*.cpu-idle') AS cpu_busy,
       avg(valor) FILTER (indicador = 'memory.memory-used') AS memory_used,
       max(valor) FILTER (indicador GLOB 'df-*.percent_bytes-used') AS disk_percent,
       max(valor) FILTER (indicador GLOB 'thermal-*.temperature') AS temperature,
       count(DISTINCT indicador) AS indicators
FROM grouped_samples
GROUP BY nodo, fecha, grupo
