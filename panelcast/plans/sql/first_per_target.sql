-- The first row of each date, entity and target.
SELECT * FROM $rows
QUALIFY row_number() OVER (PARTITION BY trade_date, entity_id, t1_return ORDER BY row_id) = 1
