WITH hours AS (
    SELECT * FROM valid_rows
    WHERE indicador = 'load.load.shortterm'
    QUALIFY row_number() OVER (
        PARTITION BY fecha, turno, nodo ORDER BY count DESC, avg DESC, max DESC, min DESC, grupo DESC) = 1
)
SELECT window_day, turno, grupo,
       CAST(row_number() OVER (PARTITION BY window_day, turno, grupo ORDER BY max(max) DESC, nodo) AS INT) AS place,
       nodo, max(max) AS peak_load, sum(avg * count) / sum(count) AS avg_load
FROM hours
GROUP BY window_day, turno, grupo, nodo
QUALIFY place <= 3
