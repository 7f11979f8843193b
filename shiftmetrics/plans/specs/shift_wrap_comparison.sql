WITH until_sunday AS (
    SELECT DISTINCT h AS week_hour, nombre AS turno
    FROM range(168) AS week(h) JOIN shift_records ON first_hour <= h AND h < end_hour
),
both_rules AS (
    SELECT fecha, turno, true AS wrap FROM labelled_samples
    UNION ALL
    SELECT fecha, coalesce(turno, 'Sin Asignar'), false FROM samples LEFT JOIN until_sunday USING (week_hour)
)
SELECT fecha, turno, count(*) FILTER (wrap) AS samples_wrap, count(*) FILTER (NOT wrap) AS samples_no_wrap
FROM both_rules
GROUP BY fecha, turno
