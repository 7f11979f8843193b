WITH checked AS (
    SELECT *, valor < lower_limit OR valor > upper_limit AS breach,
           row_number() OVER (PARTITION BY rule_id, nodo, indicador ORDER BY msg_time, msg_partition, msg_offset) AS n
    FROM samples JOIN series_rules USING (nodo, indicador)
    WHERE valor IS NOT NULL
),
streaks AS (
    SELECT *, n - coalesce(max(n) FILTER (NOT breach) OVER (PARTITION BY rule_id, nodo, indicador ORDER BY n), 0) AS streak
    FROM checked
)
SELECT rule_id, msg_partition, msg_offset, nodo, indicador, ts, valor,
       CASE WHEN streak = hits THEN 'raised'
            WHEN streak = 0 AND lag(streak) OVER (PARTITION BY rule_id, nodo, indicador ORDER BY n) >= hits THEN 'cleared'
       END AS state
FROM streaks
QUALIFY state IS NOT NULL
