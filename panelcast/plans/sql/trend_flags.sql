SELECT row_id, trade_date, entity_id, slow_invest_pace, downtrend_3d, uptrend_3d
FROM {valid_returns | series_features}
