SELECT *, count(*) OVER copies AS n_copies
FROM {valid_returns}
WINDOW copies AS (PARTITION BY trade_date, entity_id, t1_return)
QUALIFY row_id = min(row_id) OVER copies
