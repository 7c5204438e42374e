-- The loaded CSV records with a row_id that counts on from file to file.
WITH files AS (
    SELECT file_name, sum(max(line_no)) OVER (ORDER BY file_name) - max(line_no) AS lines_before
    FROM {csv_read_panel}
    GROUP BY file_name
)
SELECT (lines_before + line_no)::BIGINT AS row_id, * EXCLUDE (lines_before)
FROM {csv_read_panel} JOIN files USING (file_name)
