SELECT trade_date, entity_id, (count(*) OVER w)::INT AS n_dates, log_return,
    CASE WHEN min(log_return) OVER w < max(log_return) OVER w
         THEN sqrt(252) * avg(log_return) OVER w / stddev_pop(log_return) OVER w
    END AS information_ratio
FROM {entity_dates}
WINDOW w AS (PARTITION BY entity_id ORDER BY trade_date ROWS 251 PRECEDING)
