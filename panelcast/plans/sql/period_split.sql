WITH sides AS (
    SELECT 'train' AS side, * FROM {flatten_panel | training_rows}
    UNION ALL BY NAME
    SELECT 'test' AS side, * FROM {flatten_panel}
    WHERE year(trade_date) = 2014 AND t1_return IS NOT NULL
    UNION ALL BY NAME
    SELECT 'unlabeled' AS side, *
    FROM {align_unlabeled_columns | valid_rows | filled_rows | first_per_target}
)
SELECT side, count(row_id) AS n_rows, count(DISTINCT entity_id) AS n_entities,
    count(DISTINCT trade_date) AS n_dates, count(group_e_all_sg90) AS n_signal,
    min(trade_date) AS first_date, max(trade_date) AS last_date,
    avg(t1_return) AS target_mean, stddev_samp(t1_return) AS target_std
FROM (VALUES ('train'), ('test'), ('unlabeled')) AS wanted(side) LEFT JOIN sides USING (side)
GROUP BY side
