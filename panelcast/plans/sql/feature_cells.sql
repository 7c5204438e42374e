-- One row per prepared row and numeric feature of the scenario that uses every family.
SELECT *
FROM (
    SELECT row_id, trade_date, t1_return,
        COLUMNS(* EXCLUDE (row_id, trade_date, entity_id, t1_return, day))::DOUBLE
    FROM {prepare_panel}
)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (row_id, trade_date, t1_return))))
WHERE feature IN (SELECT unnest(features) FROM feature_sets WHERE set_name = 'all_families')
