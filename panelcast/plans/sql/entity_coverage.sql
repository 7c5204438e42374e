WITH marked AS (
    SELECT entity_id, trade_date,
        count(*) OVER (PARTITION BY entity_id, trade_date) AS n_on_date,
        trade_date - lag(trade_date) OVER (PARTITION BY entity_id ORDER BY trade_date) AS gap,
        trade_date < max(trade_date) OVER (PARTITION BY entity_id ORDER BY row_id) AS is_late
    FROM {panel_raw | valid_rows}
)
SELECT entity_id, count(*) AS n_rows, count(DISTINCT trade_date) AS n_dates,
    min(trade_date) AS first_date, max(trade_date) AS last_date,
    max(n_on_date) AS max_rows_per_date, nullif(max(gap), 0)::INT AS longest_gap,
    count(*) FILTER (is_late) AS n_out_of_order
FROM marked
GROUP BY entity_id
