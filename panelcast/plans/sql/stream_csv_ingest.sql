SELECT file_name, line_no, year(accepted.trade_date)::INT AS year, accepted.* EXCLUDE (row_id)
FROM {csv_records | valid_rows} AS accepted JOIN {csv_records} USING (row_id)
