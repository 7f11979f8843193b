WITH centred AS (
    SELECT *, median(avg) OVER peers AS peer_median FROM trusted_rows
    WHERE grupo <> 'Sin Asignar'
    WINDOW peers AS (PARTITION BY fecha, grupo, indicador)
    QUALIFY count(*) OVER peers >= 5
)
SELECT fecha, nodo, indicador, grupo, avg, peer_median, 0.6745 * (avg - peer_median) / nullif(spread, 0) AS score
FROM (SELECT *, median(abs(avg - peer_median)) OVER (PARTITION BY fecha, grupo, indicador) AS spread FROM centred)
WHERE spread > 1e-9 AND abs(score) > 3.5
