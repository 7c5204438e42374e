WITH paired AS (
    SELECT feature, x, CASE WHEN x IS NOT NULL THEN t1_return END AS y
    FROM {feature_cells | training_rows}
), measured AS (
    SELECT feature, count(x) AS n_rows,
        CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y)
             THEN corr(x, y) END AS correlation
    FROM paired
    GROUP BY feature
)
SELECT *,
    CASE WHEN abs(correlation) < 1 - 1e-9
         THEN correlation * sqrt((n_rows - 2) / (1 - correlation ** 2)) END AS t_stat,
    coalesce(abs(t_stat) >= 1.96, false) AS significant
FROM measured
