-- Each forecast once, with the outcome and signal first reported for its date and entity.
SELECT model_name, trade_date, entity_id,
    CASE WHEN isfinite(prediction) THEN prediction END AS prediction,
    CASE WHEN isfinite(prob_up) THEN prob_up END AS prob_up,
    t1_return AS outcome, group_e_all_sg90 AS signal
FROM (SELECT DISTINCT ON (forecast_id) * FROM forecasts)
LEFT JOIN {first_reports} USING (trade_date, entity_id)
