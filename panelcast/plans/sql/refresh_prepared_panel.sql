SELECT merged.row_id.origin AS origin, merged.row_id.id AS row_id,
    EXISTS (
        FROM {panel_updates | valid_rows} AS late
        WHERE late.trade_date <= merged.trade_date AND late.entity_id = merged.entity_id
    ) AS affected,
    trade_date, entity_id, t0_return, t1_return, group_e_all_sg90, delta_date, year,
    t0_return_1, t0_return_29, ratio_0_5, slow_invest_pace, COLUMNS('price_est|trend_3d|_5d')
FROM {all_deliveries | valid_rows | filled_rows | first_per_target | series_features} AS merged
