WITH numbered AS (
    SELECT *, ts = max(ts) OVER (PARTITION BY nodo, indicador) AS is_last,
           row_number() OVER (PARTITION BY nodo, indicador ORDER BY ts)
           - row_number() OVER (PARTITION BY nodo, indicador, valor ORDER BY ts) AS run
    FROM readings
)
SELECT nodo, indicador, min(ts) AS first_ts, max(ts) AS last_ts, valor, count(*) AS samples, bool_or(is_last) AS ongoing
FROM numbered
WHERE valor <> 0
GROUP BY nodo, indicador, valor, run
HAVING count(*) >= 6 AND date_diff('second', min(ts), max(ts)) >= 14400
