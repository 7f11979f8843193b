WITH seconds AS (
    SELECT nodo, ts, count(*) AS n, ts > lag(ts) OVER (PARTITION BY nodo ORDER BY ts) + INTERVAL 7200 SECOND AS begins
    FROM samples
    WHERE msg_time BETWEEN ts - INTERVAL 48 HOUR AND ts + INTERVAL 48 HOUR
    GROUP BY nodo, ts
)
SELECT nodo, min(ts) AS first_ts, max(ts) AS last_ts, CAST(sum(n) AS BIGINT) AS samples
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY nodo ORDER BY ts) AS session FROM seconds)
GROUP BY nodo, session
