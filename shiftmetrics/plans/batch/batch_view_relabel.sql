WITH hours AS (
    SELECT * EXCLUDE (turno, grupo) FROM dated_rows
    QUALIFY row_number() OVER (
        PARTITION BY fecha, nodo, indicador
        ORDER BY count DESC, avg DESC NULLS LAST, max DESC NULLS LAST, min DESC NULLS LAST) = 1
)
SELECT fecha, coalesce(turno, 'Sin Asignar') AS turno, coalesce(grupo, 'Sin Asignar') AS grupo, nodo, indicador,
       min, avg, max, count
FROM hours LEFT JOIN node_groups USING (nodo) LEFT JOIN on_duty USING (week_hour)
