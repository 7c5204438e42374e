WITH paired AS (
    SELECT model_name,
        CASE WHEN outcome IS NOT NULL THEN prediction END AS x,
        CASE WHEN prediction IS NOT NULL THEN outcome END AS y
    FROM {matched_forecasts}
)
SELECT model_name, count(*) AS n_forecasts, count(x) AS n_scored,
    CASE WHEN min(y) < max(y) THEN 1 - avg((x - y) ** 2) / var_pop(y) END AS r2,
    avg(abs(x - y)) AS mae, avg((x - y) ** 2) AS mse,
    CASE WHEN count(x) >= 2 AND min(x) < max(x) AND min(y) < max(y)
         THEN corr(x, y) END AS correlation
FROM paired
GROUP BY model_name
