WITH checked AS (
    SELECT *, valor < lower_limit OR valor > upper_limit AS breach,
           count(*) FILTER (NOT breach) OVER (PARTITION BY rule_id, nodo, indicador ORDER BY ts) AS calm_before
    FROM readings JOIN series_rules USING (nodo, indicador)
),
episodes AS (
    SELECT rule_id, nodo, indicador, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples,
           min(valor) AS min, max(valor) AS max, grupo, arg_min(week_hour, ts) AS week_hour
    FROM checked
    WHERE breach
    GROUP BY rule_id, hits, nodo, indicador, grupo, calm_before
    HAVING count(*) >= hits
)
SELECT episodes.* EXCLUDE (week_hour), coalesce(turnos, []) AS turnos
FROM episodes LEFT JOIN duty_lists USING (week_hour)
