WITH moves AS (
    SELECT * FROM node_updates
    WINDOW node AS (PARTITION BY nodo ORDER BY msg_time)
    QUALIFY row_number() OVER node = 1 OR grupo IS DISTINCT FROM lag(grupo) OVER node
)
SELECT nodo, CAST(row_number() OVER history AS INT) AS version, grupo, msg_time AS valid_from,
       lead(msg_time) OVER history AS valid_to
FROM moves
WINDOW history AS (PARTITION BY nodo ORDER BY msg_time)
