WITH pairs AS (
    SELECT trade_date, entity_id, lead(trade_date) OVER w AS next_date,
        t1_return, lead(t0_return) OVER w AS next_return
    FROM {first_reports}
    WINDOW w AS (PARTITION BY entity_id ORDER BY trade_date)
)
SELECT *,
    CASE WHEN t1_return IS NULL THEN 'label_missing'
         WHEN next_return IS NULL THEN 'return_missing'
         ELSE 'mismatch' END AS problem
FROM pairs
WHERE next_date IS NOT NULL
    AND (abs(t1_return - next_return) > 1e-9 OR (t1_return IS NULL) <> (next_return IS NULL))
