SELECT row_id, trade_date, entity_id, t0_ratio, log_t0_return, price_est
FROM {valid_returns | series_features}
