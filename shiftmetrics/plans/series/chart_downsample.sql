SELECT nodo, indicador, ts, time_bucket(INTERVAL 6 HOUR, ts) AS bucket_start, valor
FROM readings
WINDOW bucket AS (PARTITION BY nodo, indicador, bucket_start)
QUALIFY 1 IN (row_number() OVER (bucket ORDER BY ts), row_number() OVER (bucket ORDER BY ts DESC),
              row_number() OVER (bucket ORDER BY valor, ts), row_number() OVER (bucket ORDER BY valor DESC, ts))
