SELECT row_id, trade_date, entity_id, ewma_14, ewma_28
FROM {valid_returns | series_features}
