WITH earliest AS (
    SELECT model_name, trade_date, prediction, t1_return AS outcome
    FROM forecasts JOIN {first_reports} USING (trade_date, entity_id)
    WHERE isfinite(prediction) AND t1_return IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, trade_date, entity_id ORDER BY issued_at, forecast_id) = 1
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, trade_date) AS n,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM earliest
    WINDOW rising AS (PARTITION BY model_name, trade_date ORDER BY prediction)
), daily AS (
    SELECT model_name, trade_date, 1 + floor(5 * (mean_rank - 0.5) / n)::INT AS quintile,
        count(*) AS n_positions, ln(1 + avg(outcome)) AS log_return
    FROM ranked
    GROUP BY ALL
    HAVING avg(outcome) > -1
)
SELECT model_name, year(trade_date)::INT AS year, quintile, count(*) AS n_dates,
    sum(n_positions)::BIGINT AS n_positions, 252 * avg(log_return) AS annual_return,
    CASE WHEN min(log_return) < max(log_return)
         THEN sqrt(252) * avg(log_return) / stddev_pop(log_return) END AS information_ratio
FROM daily
GROUP BY ALL
