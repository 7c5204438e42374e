WITH daily AS (
    SELECT trade_date, count(*) AS n, ln(1 + avg(earning)) AS log_return
    FROM {panel_raw | valid_rows | positions}
    GROUP BY trade_date
    HAVING avg(earning) > -1
)
SELECT count(*) AS n_dates, coalesce(sum(n), 0)::BIGINT AS n_positions,
    252 * avg(log_return) AS annual_return,
    sqrt(252) * stddev_pop(log_return) AS annual_volatility,
    CASE WHEN min(log_return) < max(log_return)
         THEN sqrt(252) * avg(log_return) / stddev_pop(log_return) END AS information_ratio
FROM daily
