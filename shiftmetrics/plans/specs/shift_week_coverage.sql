SELECT week_hour, coalesce(turnos, []) AS turnos,
       CASE WHEN turnos IS NULL THEN 'gap' WHEN len(turnos) = 1 THEN 'single' ELSE 'overlap' END AS status,
       coalesce(n, 0) AS samples
FROM (SELECT CAST(range AS INT) AS week_hour FROM range(168))
LEFT JOIN duty_lists USING (week_hour)
LEFT JOIN (SELECT week_hour, count(*) AS n FROM samples GROUP BY week_hour) USING (week_hour)
