WITH checked AS (
    SELECT row_id, trade_date, entity_id,
        entity_id IS NULL AS missing_entity,
        NOT coalesce(regexp_full_match(trade_date, '\d\d\d\d-\d\d-\d\d')
            AND try_cast(trade_date AS DATE) >= DATE '0001-01-01', false) AS bad_date,
        bool_or(NOT isfinite(value)) AS non_finite_value,
        bool_or(column_name LIKE '%return' AND isfinite(value) AND value <= -1) AS impossible_return,
        count(*) FILTER (isfinite(value)) = 0 AS no_values
    FROM {panel_raw | value_cells}
    GROUP BY row_id, trade_date, entity_id
)
SELECT row_id, problem, trade_date, entity_id, problem IN ('missing_entity', 'bad_date') AS rejected
FROM checked
UNPIVOT (applies FOR problem IN
    (missing_entity, bad_date, non_finite_value, impossible_return, no_values))
WHERE applies
