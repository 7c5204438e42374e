SELECT trade_date, n_positions, count(*) OVER w AS n_dates, log_return,
    CASE WHEN min(log_return) OVER w < max(log_return) OVER w
         THEN sqrt(252) * avg(log_return) OVER w / stddev_pop(log_return) OVER w
    END AS information_ratio
FROM {daily_strategy_return}
WHERE log_return IS NOT NULL
WINDOW w AS (ORDER BY trade_date)
