-- One row per row and value column.
SELECT * FROM $rows
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(t[01]_return|global_|group_)')))
