WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT nodo, indicador, ts, valor, row_number() OVER (PARTITION BY nodo, indicador ORDER BY ts) AS n FROM readings
),
walk AS (
    SELECT *, valor AS smoothed FROM numbered WHERE n = 1
    UNION ALL
    SELECT step.*, step.valor + (smoothed - step.valor) * pow(0.5, date_diff('second', walk.ts, step.ts) / 3600)
    FROM walk JOIN numbered AS step ON step.nodo = walk.nodo AND step.indicador = walk.indicador AND step.n = walk.n + 1
)
SELECT nodo, indicador, ts, valor, smoothed FROM walk
