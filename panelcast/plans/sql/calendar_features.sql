SELECT row_id, trade_date, entity_id, delta_date, year, day, month
FROM {valid_returns | series_features}
