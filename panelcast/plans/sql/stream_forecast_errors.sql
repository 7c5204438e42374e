SELECT model_name, date_trunc('month', trade_date)::DATE AS month_start,
    count(*) AS n_forecasts, count(prediction - outcome) AS n_scored,
    avg(prediction - outcome) AS bias, avg(abs(prediction - outcome)) AS mae,
    avg((prediction - outcome) ** 2) AS mse
FROM {matched_forecasts}
WHERE trade_date IS NOT NULL
GROUP BY 1, 2
