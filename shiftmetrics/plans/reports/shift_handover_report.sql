WITH weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', ts) AS TIMESTAMP) - to_days(back) AS monday
    FROM (SELECT ts, unnest([0, 7]) AS back FROM samples)
),
occurrences AS (
    SELECT DISTINCT nombre AS turno, monday + to_hours(first_hour) AS starts_at, monday + to_hours(end_hour) AS ends_at
    FROM (SELECT *, unnest((SELECT list(monday) FROM weeks)) AS monday FROM shift_records)
)
SELECT turno, starts_at, ends_at, grupo, indicador, count(DISTINCT nodo) AS nodes,
       min(valor) AS min, avg(valor) AS avg, max(valor) AS max, count(valor) AS count
FROM grouped_samples JOIN occurrences ON starts_at <= ts AND ts < ends_at
GROUP BY ALL
