SELECT row_id, trade_date, entity_id, price_est,
    drawdown_min_price_est_14, drawdown_max_price_est_14,
    max_decrease_price_est_14, min_decrease_price_est_14
FROM {valid_returns | series_features}
