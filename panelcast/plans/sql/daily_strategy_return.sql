SELECT trade_date, count(*) AS n_positions,
    count(*) FILTER (signal > 0) AS n_long, count(*) FILTER (signal < 0) AS n_short,
    avg(earning) AS avg_return,
    CASE WHEN avg(earning) > -1 THEN ln(1 + avg(earning)) END AS log_return
FROM {valid_returns | positions}
GROUP BY trade_date
