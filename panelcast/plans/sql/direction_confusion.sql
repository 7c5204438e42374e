WITH cells AS (
    SELECT DISTINCT model_name, year,
        unnest([0, 0, 1, 1]) AS went_up, unnest([0, 1, 0, 1]) AS predicted_up
    FROM {direction_calls}
)
SELECT model_name, year, went_up, predicted_up, count(prob_up) AS n_forecasts
FROM cells LEFT JOIN {direction_calls} USING (model_name, year, went_up, predicted_up)
GROUP BY ALL
