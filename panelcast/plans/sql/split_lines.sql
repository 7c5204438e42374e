-- Each line with its fields, split at the commas outside double quotes.
SELECT *, line_no <> 1 AND trim(line_text, ' ') <> '' AS has_record,
    [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)
    ] AS fields
FROM panel_lines
