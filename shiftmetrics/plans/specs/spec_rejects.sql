WITH judged AS (
    SELECT msg_partition, msg_offset, 0 AS piece,
           CASE WHEN msg_value IS NOT NULL AND text IS NULL THEN 'encoding'
                WHEN text IS NULL OR regexp_full_match(text, '[ \t\n\r\f\v]*') THEN 'empty' END AS reason
    FROM spec_texts
    UNION ALL
    SELECT msg_partition, msg_offset, piece,
           CASE WHEN object IS NULL THEN 'json'
                WHEN nodo IS NULL AND nombre IS NULL THEN 'unknown'
                WHEN nombre IS NOT NULL AND (days[1] IS NULL OR days[2] IS NULL) THEN 'day'
                WHEN nombre IS NOT NULL AND (hours[1] IS NULL OR hours[2] IS NULL) THEN 'hour' END
    FROM spec_fields
)
SELECT * FROM judged WHERE reason IS NOT NULL
