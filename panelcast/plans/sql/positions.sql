-- The distinct, complete positions and what each earns.
SELECT DISTINCT trade_date, entity_id, group_e_all_sg90 AS signal, t1_return,
    sign(group_e_all_sg90) * t1_return AS earning
FROM $rows
WHERE group_e_all_sg90 IS NOT NULL AND t1_return IS NOT NULL
