SELECT row_id, trade_date, entity_id, COLUMNS('^ratio_0_')
FROM {valid_returns | series_features}
