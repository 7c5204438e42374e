SELECT row_id, trade_date, entity_id, COLUMNS('^t0_return')
FROM {valid_returns | series_features}
