SELECT row_id, trade_date, entity_id, price_est,
    mean_price_est_14, std_price_est_14, upper_bb_price_est_14, lower_bb_price_est_14
FROM {valid_returns | series_features}
