SELECT trade_date, entity_id, column_name,
    count(*) AS n_values, count(DISTINCT value) AS n_distinct,
    arg_min(value, row_id) AS earliest_value, arg_max(value, row_id) AS latest_value,
    max(value) - min(value) AS spread
FROM {panel_raw | valid_rows | value_cells}
WHERE value IS NOT NULL
GROUP BY trade_date, entity_id, column_name
HAVING min(value) < max(value)
