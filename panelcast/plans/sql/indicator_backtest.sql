WITH sides AS (
    SELECT trade_date, t1_return,
        sign(group_e_all_sg90)::INT AS news,
        uptrend_3d - downtrend_3d AS trend,
        (rsi_price_est_14 < 30)::INT - (rsi_price_est_14 > 70)::INT AS rsi,
        (price_est * (1 + 1e-6) < lower_bb_price_est_14)::INT
            - (price_est * (1 - 1e-6) > upper_bb_price_est_14)::INT AS bands
    FROM {prepare_panel}
    WHERE t1_return IS NOT NULL
), held AS (
    SELECT *, side * t1_return AS earning
    FROM sides UNPIVOT (side FOR strategy IN (news, trend, rsi, bands))
), daily AS (
    SELECT strategy, trade_date, count(*) AS n, ln(1 + avg(earning)) AS log_return,
        count(*) FILTER (side <> 0) AS traded
    FROM held
    GROUP BY strategy, trade_date
    HAVING avg(earning) > -1
)
SELECT strategy, year(trade_date)::INT AS year,
    count(*) AS n_dates, sum(n)::BIGINT AS n_positions, sum(traded)::BIGINT AS n_trades,
    CASE WHEN min(log_return) < max(log_return)
         THEN sqrt(252) * avg(log_return) / stddev_pop(log_return) END AS information_ratio
FROM daily
GROUP BY 1, 2
