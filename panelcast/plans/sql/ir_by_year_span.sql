WITH daily AS (
    SELECT year(trade_date)::INT AS year, n_positions AS n, log_return
    FROM {daily_strategy_return}
    WHERE log_return IS NOT NULL
), scored_years AS (
    SELECT DISTINCT year FROM daily
)
SELECT opening.year AS first_year, closing.year AS last_year,
    count(*) AS n_dates, sum(n)::BIGINT AS n_positions, 252 * avg(log_return) AS annual_return,
    CASE WHEN min(log_return) < max(log_return)
         THEN sqrt(252) * avg(log_return) / stddev_pop(log_return) END AS information_ratio
FROM daily
JOIN scored_years AS opening ON opening.year <= daily.year
JOIN scored_years AS closing ON closing.year >= daily.year
GROUP BY opening.year, closing.year
