SELECT row_id, trade_date, entity_id, NULL::DOUBLE AS t1_return,
    CASE WHEN isfinite(COLUMNS('^(t[01]_return|global_|group_)'))
         THEN COLUMNS('^(t[01]_return|global_|group_)') END,
    0e0 AS group_am_all, 0e0 AS group_am_head, 0e0 AS group_am_body,
    0e0 AS group_am_all_sg90, 0e0 AS group_am_head_sg90, 0e0 AS group_am_body_sg90,
    0e0 AS group_am_all_sg365, 0e0 AS group_am_head_sg365, 0e0 AS group_am_body_sg365
FROM panel_unlabeled
