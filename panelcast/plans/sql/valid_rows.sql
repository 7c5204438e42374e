-- The scattered rows with an entity and a real date; NaN and infinities are null.
SELECT row_id, try_cast(trade_date AS DATE) AS trade_date, entity_id,
    CASE WHEN isfinite(COLUMNS('^(t[01]_return|global_|group_)'))
         THEN COLUMNS('^(t[01]_return|global_|group_)') END
FROM $rows
WHERE entity_id IS NOT NULL
    AND regexp_full_match(trade_date, '\d\d\d\d-\d\d-\d\d')
    AND try_cast(trade_date AS DATE) >= DATE '0001-01-01'
