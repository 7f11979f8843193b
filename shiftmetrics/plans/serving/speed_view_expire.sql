SELECT * EXCLUDE (hour_label)
FROM speed_rows
WHERE NOT EXISTS (
    SELECT 1 FROM batch_store AS batch
    WHERE batch.nodo = speed_rows.nodo AND batch.indicador = speed_rows.indicador AND batch.fecha = hour_label
)
