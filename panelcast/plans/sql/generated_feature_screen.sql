WITH cells AS (
    SELECT row_id, t1_return, feature, value
    FROM {flatten_panel | training_rows}
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^(t0_return|global_|group_)')))
), candidates AS (
    SELECT 'log' AS kind, feature AS feature_a, '' AS feature_b, t1_return,
        CASE WHEN value > 0 THEN ln(value) END AS x
    FROM cells
    UNION ALL
    SELECT 'sqrt', feature, '', t1_return, CASE WHEN value >= 0 THEN sqrt(value) END FROM cells
    UNION ALL
    SELECT 'product', a.feature, b.feature, a.t1_return, a.value * b.value
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.feature < b.feature
)
SELECT kind, feature_a, feature_b, count(x) AS n_rows,
    CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y)
         THEN corr(x, y) END AS correlation
FROM (SELECT *, CASE WHEN x IS NOT NULL THEN t1_return END AS y FROM candidates)
GROUP BY kind, feature_a, feature_b
