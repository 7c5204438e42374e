SELECT entity_id, count(*) AS n_dates, sum(n)::BIGINT AS n_positions,
    252 * avg(log_return) AS annual_return,
    sqrt(252) * stddev_pop(log_return) AS annual_volatility,
    CASE WHEN min(log_return) < max(log_return)
         THEN sqrt(252) * avg(log_return) / stddev_pop(log_return) END AS information_ratio
FROM {entity_dates}
GROUP BY entity_id
