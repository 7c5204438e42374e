WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY trade_date, row_id) - 1 AS place
    FROM {valid_returns}
), places AS (
    SELECT entity_id, place FROM numbered WHERE t0_return IS NULL
    UNION
    SELECT entity_id, place - 1 FROM numbered WHERE t0_return IS NULL
)
SELECT entity_id, place, row_id, trade_date, t0_return,
    place >= 0 AND t0_return IS NULL AS is_missing
FROM places LEFT JOIN numbered USING (entity_id, place)
