-- The scored chances of a gain, with the direction called and the one taken.
SELECT model_name, year(trade_date)::INT AS year, prob_up,
    (outcome > 0)::INT AS went_up, (prob_up > 0.5)::INT AS predicted_up
FROM {matched_forecasts}
WHERE prob_up IS NOT NULL AND outcome IS NOT NULL
