WITH nodes AS (
    SELECT nodo, count(*) AS n, list(delay ORDER BY delay) AS delays, count(*) FILTER (delay < -60000) AS ahead,
           count(*) FILTER (msg_time > window_day + INTERVAL 26 HOUR) AS missed_cutoff
    FROM (SELECT *, CAST(floor((epoch_us(msg_time) - epoch_us(ts)) / 1000) AS BIGINT) AS delay FROM samples)
    GROUP BY nodo
)
SELECT nodo, n AS samples, delays[CAST(ceil(50 * n / 100) AS BIGINT)] AS p50_delay_ms,
       delays[CAST(ceil(99 * n / 100) AS BIGINT)] AS p99_delay_ms, delays[n] AS max_delay_ms, ahead, missed_cutoff
FROM nodes
