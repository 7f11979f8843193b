WITH recent AS (
    SELECT *, date_diff('second', TIMESTAMP '2025-10-28 02:00:00', ts) / 86400 AS days FROM readings
    WHERE starts_with(indicador, 'df-') AND ends_with(indicador, '.percent_bytes-used')
)
SELECT nodo, indicador, count(*) AS samples,
       CASE WHEN abs(regr_slope(valor, days)) < 1e-9 THEN 0 ELSE regr_slope(valor, days) END AS percent_per_day,
       regr_intercept(valor, days) AS percent_now,
       CASE WHEN percent_per_day > 0.01 THEN greatest((100 - percent_now) / percent_per_day, 0) END AS days_left
FROM recent
WHERE days >= -3 AND days < 0
GROUP BY nodo, indicador
HAVING count(*) >= 10
