WITH sizes AS (
    SELECT min(row_id) AS row_id, count(*) AS n_rows, count(DISTINCT t1_return) > 1 AS restated
    FROM {panel_raw | valid_rows}
    GROUP BY trade_date, entity_id
)
SELECT row_id AS first_row_id, * EXCLUDE (row_id) FROM {flatten_panel} JOIN sizes USING (row_id)
