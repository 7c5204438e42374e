SELECT merged.row_id.origin AS origin, merged.row_id.id AS row_id, * EXCLUDE (row_id),
    EXISTS (
        FROM {panel_updates | valid_rows} AS late
        WHERE late.trade_date = merged.trade_date AND late.entity_id = merged.entity_id
    ) AS touched
FROM {all_deliveries | valid_rows | filled_rows | first_per_target} AS merged
