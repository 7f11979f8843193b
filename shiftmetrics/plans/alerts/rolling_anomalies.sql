SELECT fecha, nodo, indicador, avg, count(*) OVER history AS history_hours, avg(avg) OVER history AS baseline,
       stddev_samp(avg) OVER history AS deviation, (avg - baseline) / nullif(deviation, 0) AS score
FROM trusted_rows
WINDOW history AS (
    PARTITION BY nodo, indicador ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
QUALIFY history_hours >= 12 AND deviation > 1e-6 * abs(baseline) AND abs(score) > 4
