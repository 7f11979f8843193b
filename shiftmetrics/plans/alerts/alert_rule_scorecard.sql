WITH checked AS (
    SELECT *, date_trunc('hour', ts) AS hour_start, valor < lower_limit OR valor > upper_limit AS breach,
           count(*) FILTER (NOT breach) OVER (PARTITION BY rule_id, nodo, indicador ORDER BY ts) AS calm_before
    FROM readings JOIN series_rules USING (nodo, indicador)
),
episodes AS (
    SELECT rule_id, nodo, min(hour_start) AS first_hour, max(hour_start) AS last_hour
    FROM checked
    WHERE breach
    GROUP BY rule_id, hits, nodo, indicador, calm_before
    HAVING count(*) >= hits
),
spans AS (
    SELECT *, true AS is_episode FROM episodes
    UNION ALL
    SELECT DISTINCT rule_id, nodo, hour_start, hour_start, false FROM checked
),
judged AS (
    SELECT *,
           EXISTS (
               SELECT 1 FROM tickets
               WHERE tickets.nodo = spans.nodo AND opened_at < last_hour + INTERVAL 1 HOUR
                 AND coalesce(closed_at > greatest(opened_at, first_hour), true)) AS incident,
           EXISTS (
               SELECT 1 FROM episodes
               WHERE episodes.rule_id = spans.rule_id AND episodes.nodo = spans.nodo
                 AND spans.first_hour BETWEEN episodes.first_hour AND episodes.last_hour) AS alerting
    FROM spans
)
SELECT rule_id, count(*) FILTER (NOT is_episode) AS watched_hours,
       count(*) FILTER (NOT is_episode AND incident) AS incident_hours,
       count(*) FILTER (NOT is_episode AND incident AND alerting) / nullif(incident_hours, 0) AS recall,
       count(*) FILTER (is_episode) AS episodes,
       count(*) FILTER (is_episode AND incident) / nullif(episodes, 0) AS "precision",
       CASE WHEN watched_hours = 0 THEN 'unused' WHEN episodes = 0 THEN 'quiet'
            WHEN "precision" < 0.5 THEN 'noisy' ELSE 'useful' END AS rating
FROM rules LEFT JOIN judged USING (rule_id)
GROUP BY rule_id
