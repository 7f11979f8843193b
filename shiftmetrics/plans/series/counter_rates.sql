WITH steps AS (
    SELECT *, valor - lag(valor) OVER series AS difference, date_diff('second', lag(ts) OVER series, ts) AS duration
    FROM readings
    WHERE contains(indicador, '.if_octets.') OR contains(indicador, '.disk_ops.')
    WINDOW series AS (PARTITION BY nodo, indicador ORDER BY ts)
)
SELECT nodo, indicador, fecha, sum(CASE WHEN difference < 0 THEN valor ELSE difference END) AS increase,
       CAST(sum(duration) AS BIGINT) AS seconds, increase / seconds AS rate, count(*) FILTER (difference < 0) AS resets
FROM steps
WHERE duration IS NOT NULL
GROUP BY nodo, indicador, fecha
