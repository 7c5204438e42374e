SELECT row_id, trade_date, entity_id, price_est,
    mean_price_est_14, std_price_est_14, upper_bb_price_est_14, lower_bb_price_est_14,
    rsi_price_est_14, rsi_price_est_28, slow_invest_pace, downtrend_3d, uptrend_3d
FROM {valid_returns | series_features}
