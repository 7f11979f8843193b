SELECT *, CAST(floor(epoch(coalesce(resumed_at, (SELECT max(fecha) FROM speed_rows)))) - floor(epoch(last_seen))
               AS BIGINT) AS seconds
FROM (
    SELECT grupo, fecha AS last_seen, lead(fecha) OVER (PARTITION BY grupo ORDER BY fecha) AS resumed_at
    FROM (SELECT DISTINCT coalesce(grupo, 'Sin Asignar') AS grupo, fecha FROM speed_rows)
)
WHERE seconds > 3600
