WITH first_sent AS (
    SELECT * FROM samples
    WHERE valor IS NOT NULL AND msg_time BETWEEN ts - INTERVAL 2 HOUR AND ts + INTERVAL 2 HOUR
    QUALIFY row_number() OVER (PARTITION BY nodo, indicador, ts ORDER BY msg_time, msg_partition, msg_offset) = 1
)
SELECT nodo, ts, used, free, 100 * used / nullif(used + free, 0) AS used_percent
FROM (SELECT nodo, ts, valor AS used FROM first_sent WHERE indicador = 'memory.memory-used')
JOIN (SELECT nodo, ts, valor AS free FROM first_sent WHERE indicador = 'memory.memory-free') USING (nodo, ts)
