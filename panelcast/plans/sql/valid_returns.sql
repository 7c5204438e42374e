-- The daily returns with a date and an entity; NaN and infinities are null.
SELECT row_id, trade_date, entity_id,
    CASE WHEN isfinite(t0_return) THEN t0_return END AS t0_return,
    CASE WHEN isfinite(t1_return) THEN t1_return END AS t1_return,
    CASE WHEN isfinite(group_e_all_sg90) THEN group_e_all_sg90 END AS group_e_all_sg90
FROM daily_returns
WHERE trade_date IS NOT NULL AND entity_id IS NOT NULL
