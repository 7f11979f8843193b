WITH days AS (
    SELECT CAST(unnest(generate_series(min(window_day), max(window_day), INTERVAL 1 DAY)) AS DATE) AS window_day
    FROM dated_rows
),
counted AS (
    SELECT window_day, count(fecha) AS view_rows, count(DISTINCT fecha) AS hours,
           count(fecha) - count(DISTINCT (fecha, turno, grupo, nodo, indicador)) FILTER (fecha IS NOT NULL) AS extra_rows
    FROM days LEFT JOIN dated_rows USING (window_day)
    GROUP BY window_day
)
SELECT *, CASE WHEN view_rows = 0 THEN 'missing' WHEN extra_rows > 0 THEN 'doubled'
               WHEN hours < 24 THEN 'incomplete' ELSE 'ok' END AS status
FROM counted
