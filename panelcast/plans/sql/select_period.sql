SELECT row_id, year(trade_date)::INT AS year, trade_date, entity_id, group_e_all_sg90, t1_return,
    COLUMNS('^global_')
FROM {flatten_panel | training_rows}
