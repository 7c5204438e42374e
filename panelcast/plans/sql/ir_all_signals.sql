WITH held AS (
    SELECT signal_name, trade_date, sign(score) * t1_return AS earning
    FROM {flatten_panel}
    UNPIVOT INCLUDE NULLS (score FOR signal_name IN (COLUMNS('^(global|group)_')))
), daily AS (
    SELECT signal_name, trade_date, count(*) AS n, ln(1 + avg(earning)) AS log_return
    FROM held WHERE earning IS NOT NULL
    GROUP BY signal_name, trade_date
    HAVING avg(earning) > -1
)
SELECT signal_name, count(n) AS n_dates, coalesce(sum(n), 0)::BIGINT AS n_positions,
    252 * avg(log_return) AS annual_return,
    CASE WHEN min(log_return) < max(log_return)
         THEN sqrt(252) * avg(log_return) / stddev_pop(log_return) END AS information_ratio
FROM (SELECT DISTINCT signal_name FROM held) LEFT JOIN daily USING (signal_name)
GROUP BY signal_name
