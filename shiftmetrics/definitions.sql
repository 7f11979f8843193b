-- Terms shared by the queries' statements. Times are UTC timestamps without a zone.
WITH
metric_lines AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, msg_value,
           try(decode(msg_value)) AS line
    FROM metric_messages
),
judged_lines AS (
    SELECT *,
           CASE WHEN msg_value IS NOT NULL AND line IS NULL THEN 'encoding'
                WHEN line IS NULL OR len(tokens) = 0 THEN 'empty'
                WHEN len(tokens) < 3 THEN 'short'
                WHEN starts_with(tokens[1], '.') THEN 'node'
                WHEN NOT (regexp_full_match(tokens[2], '[nN][aA][nN]')
                          OR (regexp_full_match(tokens[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              AND coalesce(isfinite(try_cast(tokens[2] AS DOUBLE)), false))) THEN 'value'
                WHEN NOT regexp_full_match(tokens[3], '[0-9]{1,10}(\.[0-9]+)?') THEN 'time'
           END AS reason
    FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f\v]+') AS tokens FROM metric_lines)
),
samples AS (
    SELECT *, strftime(ts, '%Y-%m-%dT%H:00') AS fecha, CAST(ts - INTERVAL 2 HOUR AS DATE) AS window_day,
           CAST((isodow(ts) - 1) * 24 + hour(ts) AS INT) AS week_hour
    FROM (
        SELECT msg_partition, msg_offset, msg_time,
               make_timestamp(CAST(split_part(tokens[3], '.', 1) AS BIGINT) * 1000000) AS ts,
               split_part(tokens[1], '.', 1) AS nodo,
               substr(tokens[1], strpos(tokens[1], '.') + 1) AS indicador,
               CASE WHEN lower(tokens[2]) <> 'nan' THEN CAST(tokens[2] AS DOUBLE) END AS valor
        FROM judged_lines
        WHERE reason IS NULL
        OFFSET 0
    )
),
-- One value per series and second: the last one sent.
readings AS (
    SELECT * FROM samples
    WHERE valor IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY nodo, indicador, ts ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
),
spec_texts AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, msg_value,
           try(decode(msg_value)) AS text
    FROM spec_messages
),
spec_pieces AS (
    SELECT msg_partition, msg_offset, msg_time, CAST(piece AS INT) AS piece,
           CASE WHEN json_valid(part) AND regexp_matches(part, '^\s*\{') AND NOT regexp_matches(part, ',\s*\}\s*$')
                THEN part END AS object
    FROM (
        SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1) AS piece
        FROM (
            SELECT *, string_split(regexp_replace(text, '\}[ \t\n\r\f\v]*\{', '}<cut>{', 'g'), '<cut>') AS parts
            FROM spec_texts
            WHERE regexp_matches(text, '[^ \t\n\r\f\v]')
        )
    )
),
spec_fields AS (
    SELECT *, object ->> 'servidor_nombre' AS nodo, object ->> 'servidor_grupo' AS grupo, object ->> 'nombre' AS nombre,
           [list_position(['lunes', 'martes', 'miercoles', 'jueves', 'viernes', 'sabado', 'domingo'],
                          translate(lower(trim(name, ' ')), 'éá', 'ea')) - 1
            FOR name IN [object ->> 'dia_inicio', object ->> 'dia_fin']] AS days,
           [CASE WHEN regexp_full_match(head, '[0-9]{1,2}') AND try_cast(head AS INT) <= 24 THEN try_cast(head AS INT) END
            FOR head IN [split_part(object ->> 'hora_inicio', ':', 1), split_part(object ->> 'hora_fin', ':', 1)]] AS hours
    FROM spec_pieces
),
node_records AS (
    SELECT msg_time, msg_partition, msg_offset, piece, nodo, grupo FROM spec_fields WHERE nodo IS NOT NULL
),
-- The last record of each node at each msg_time.
node_updates AS (
    SELECT nodo, grupo, msg_time FROM node_records
    QUALIFY row_number() OVER (PARTITION BY nodo, msg_time ORDER BY msg_partition DESC, msg_offset DESC, piece DESC) = 1
),
node_groups AS (
    SELECT nodo, grupo FROM node_updates QUALIFY row_number() OVER (PARTITION BY nodo ORDER BY msg_time DESC) = 1
),
shift_records AS (
    SELECT *, CASE WHEN stated_end < first_hour THEN stated_end + 168 ELSE stated_end END AS end_hour
    FROM (
        SELECT msg_time, nombre, CAST(days[1] * 24 + hours[1] AS INT) AS first_hour,
               CAST(days[2] * 24 + hours[2] AS INT) AS stated_end
        FROM spec_fields
    )
    WHERE nombre IS NOT NULL AND first_hour IS NOT NULL AND stated_end IS NOT NULL
),
on_duty AS (
    SELECT CAST(h AS INT) AS week_hour, nombre AS turno, min(msg_time) AS known_since
    FROM range(168) AS week(h)
    JOIN shift_records ON (first_hour <= h AND h < end_hour) OR (first_hour <= h + 168 AND h + 168 < end_hour)
    GROUP BY h, nombre
),
duty_lists AS (
    SELECT week_hour, list(turno ORDER BY turno) AS turnos FROM on_duty GROUP BY week_hour
),
grouped_samples AS (
    SELECT samples.*, coalesce(grupo, 'Sin Asignar') AS grupo FROM samples LEFT JOIN node_groups USING (nodo)
),
labelled_samples AS (
    SELECT grouped_samples.*, coalesce(turno, 'Sin Asignar') AS turno
    FROM grouped_samples LEFT JOIN on_duty USING (week_hour)
),
rules AS (
    SELECT rule_id, grupo AS rule_group, greatest(coalesce(hits, 1), 1) AS hits,
           '(?s)' || replace(regexp_escape(indicator_mask), '\*', '.*') AS pattern,
           CASE WHEN NOT isnan(lower_limit) THEN lower_limit ELSE '-inf' END AS lower_limit,
           CASE WHEN NOT isnan(upper_limit) THEN upper_limit ELSE 'inf' END AS upper_limit
    FROM threshold_rules
),
-- Every series with each rule that applies to it.
series_rules AS (
    SELECT nodo, indicador, grupo, rule_id, hits, lower_limit, upper_limit
    FROM (SELECT DISTINCT nodo, indicador, grupo FROM grouped_samples)
    JOIN rules ON regexp_full_match(indicador, pattern) AND coalesce(rule_group = grupo, true)
),
dated_rows AS (
    SELECT *, CAST(hour_start - INTERVAL 2 HOUR AS DATE) AS window_day,
           CAST((isodow(hour_start) - 1) * 24 + hour(hour_start) AS INT) AS week_hour
    FROM (SELECT *, try_strptime(fecha, '%Y-%m-%dT%H:00') AS hour_start FROM batch_store)
    WHERE strftime(hour_start, '%Y-%m-%dT%H:00') = fecha AND year(hour_start) BETWEEN 1 AND 9999
),
valid_rows AS (
    SELECT * FROM dated_rows WHERE count > 0 AND isfinite(min) AND isfinite(avg) AND isfinite(max)
),
-- The fullest stored row of each view key.
compact_rows AS (
    SELECT *, count(*) OVER (PARTITION BY fecha, turno, grupo, nodo, indicador) AS copies FROM dated_rows
    QUALIFY row_number() OVER (
        PARTITION BY fecha, turno, grupo, nodo, indicador
        ORDER BY count DESC, avg DESC NULLS LAST, max DESC NULLS LAST, min DESC NULLS LAST) = 1
),
-- The fullest valid row of each series and hour.
trusted_rows AS (
    SELECT * FROM valid_rows
    QUALIFY row_number() OVER (
        PARTITION BY fecha, nodo, indicador ORDER BY count DESC, avg DESC, max DESC, min DESC, grupo DESC) = 1
),
speed_rows AS (
    SELECT *, strftime(fecha, '%Y-%m-%dT%H:00') AS hour_label
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(fecha)) AS fecha) FROM speed_store)
),
tickets AS (
    SELECT ticket_id, nodo, make_timestamp(epoch_us(opened_at)) AS opened_at,
           make_timestamp(epoch_us(closed_at)) AS closed_at
    FROM incident_tickets
)
