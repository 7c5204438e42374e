-- The 40 fields of each loaded line as text, null if missing, and as a number, null if it is none.
WITH padded AS (
    SELECT file_name, line_no,
        unnest(range(1, 41))::INT AS field_no, unnest(list_resize(fields, 40)) AS field
    FROM {split_lines}
    WHERE has_record AND len(fields) <= 40
)
SELECT file_name, line_no, field_no,
    CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') THEN field END AS text,
    CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(field AS DOUBLE))
         THEN try_cast(field AS DOUBLE) END AS number
FROM padded
