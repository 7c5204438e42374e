SELECT entity_id, entity_name, sector, trade_date, place AS n_rows,
    (max(trade_date) OVER () - trade_date)::INT AS days_stale, price_est,
    mean_price_est_14, std_price_est_14, upper_bb_price_est_14, lower_bb_price_est_14,
    drawdown_min_price_est_14, drawdown_max_price_est_14,
    max_decrease_price_est_14, min_decrease_price_est_14,
    rsi_price_est_14, rsi_price_est_28, slow_invest_pace, downtrend_3d, uptrend_3d
FROM {valid_returns | series_features}
LEFT JOIN entities USING (entity_id)
QUALIFY place = max(place) OVER (PARTITION BY entity_id)
