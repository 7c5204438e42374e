SELECT * FROM {panel_raw | valid_rows | filled_rows}
