-- The row that arrived first for each date and entity.
SELECT * FROM {valid_returns}
QUALIFY row_number() OVER (PARTITION BY trade_date, entity_id ORDER BY row_id) = 1
