SELECT row_id, trade_date, entity_id, COLUMNS('_t0_return_5d')
FROM {valid_returns | series_features}
