WITH paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        CASE WHEN b.x IS NOT NULL THEN a.x END AS x, CASE WHEN a.x IS NOT NULL THEN b.x END AS y
    FROM {feature_cells} AS a
    JOIN {feature_cells} AS b ON a.row_id = b.row_id AND a.feature < b.feature
)
SELECT feature_a, feature_b, count(x) AS n_rows,
    CASE WHEN count(x) >= 2 AND min(x) < max(x) AND min(y) < max(y)
         THEN corr(x, y) END AS correlation
FROM paired
GROUP BY feature_a, feature_b
