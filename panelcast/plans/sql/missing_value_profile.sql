WITH before_flattening AS (
    SELECT column_name, count(*) AS n_raw, count(*) - count(value) AS missing_raw
    FROM {panel_raw | valid_rows | value_cells} GROUP BY column_name
), after_flattening AS (
    SELECT column_name, count(*) AS n_flat, count(*) - count(value) AS missing_flat
    FROM {flatten_panel | value_cells} GROUP BY column_name
)
SELECT *, missing_raw / n_raw AS share_raw, missing_flat / n_flat AS share_flat
FROM before_flattening JOIN after_flattening USING (column_name)
