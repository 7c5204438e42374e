SELECT row_id, trade_date, entity_id, price_est, rsi_price_est_14, rsi_price_est_28
FROM {valid_returns | series_features}
