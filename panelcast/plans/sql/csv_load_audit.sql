WITH unreadable AS (
    SELECT DISTINCT file_name, line_no, true AS has_text
    FROM {loaded_fields}
    WHERE field_no > 2 AND text IS NOT NULL AND number IS NULL
), expected AS (
    SELECT 'DATE,RP_ENTITY_ID,' || upper(string_agg(column_name, ',')) AS header_text
    FROM (DESCRIBE panel_raw)
    WHERE column_type = 'DOUBLE'
)
SELECT file_name,
    bool_or(line_no = 1 AND line_text = (SELECT header_text FROM expected)) AS header_ok,
    count(*) FILTER (line_no <> 1) AS n_lines,
    count(*) FILTER (line_no <> 1 AND NOT has_record) AS n_blank,
    count(*) FILTER (has_record AND len(fields) < 40) AS n_short,
    count(*) FILTER (has_record AND len(fields) = 40) AS n_complete,
    count(*) FILTER (has_record AND len(fields) > 40) AS n_too_long,
    count(has_text) AS n_bad_number
FROM {split_lines} LEFT JOIN unreadable USING (file_name, line_no)
GROUP BY file_name
