WITH paired AS (
    SELECT feature, year(trade_date)::INT AS year, x, CASE WHEN x IS NOT NULL THEN t1_return END AS y
    FROM {feature_cells}
    WHERE t1_return IS NOT NULL
), base AS (
    SELECT feature, avg(x) AS base_mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) END AS base_std
    FROM {feature_cells | training_rows}
    GROUP BY feature
)
SELECT feature, year, count(x) AS n_values, 1 - count(x) / count(*) AS null_share,
    avg(x) AS mean_value, stddev_pop(x) AS std_value, (avg(x) - base_mean) / base_std AS mean_shift,
    CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y)
         THEN corr(x, y) END AS correlation
FROM paired LEFT JOIN base USING (feature)
GROUP BY feature, year, base_mean, base_std
