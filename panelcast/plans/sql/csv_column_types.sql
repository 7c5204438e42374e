SELECT file_name, field_no, count(*) - count(text) AS n_missing, count(number) AS n_numbers,
    count(text) - count(number) AS n_text,
    CASE WHEN count(text) > count(number) THEN 'string'
         WHEN count(*) = count(*) FILTER (regexp_full_match(text, '[ +0-9-]+')) THEN 'integer'
         ELSE 'double' END AS inferred_type
FROM {loaded_fields}
GROUP BY file_name, field_no
