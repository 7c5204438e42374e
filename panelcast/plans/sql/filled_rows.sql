-- Each null takes the nearest later value of its date and entity, else the nearest earlier one.
SELECT row_id, trade_date, entity_id,
    coalesce(
        first_value(COLUMNS('^(t[01]_return|global_|group_)') IGNORE NULLS) OVER later,
        last_value(COLUMNS('^(t[01]_return|global_|group_)') IGNORE NULLS) OVER earlier)
FROM $rows
WINDOW w AS (PARTITION BY trade_date, entity_id ORDER BY row_id),
    later AS (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
    earlier AS (w ROWS UNBOUNDED PRECEDING)
