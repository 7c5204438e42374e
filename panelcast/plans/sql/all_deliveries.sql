-- The raw panel followed by its updates, with the origin folded into row_id so that it sorts first.
SELECT * REPLACE (struct_pack(origin := 'raw', id := row_id) AS row_id) FROM panel_raw
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (received_at)
    REPLACE (struct_pack(origin := 'update', id := row_id) AS row_id)
FROM panel_updates
