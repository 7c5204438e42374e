WITH held AS (
    SELECT trade_date, entity_id, earning, coalesce(sector, 'unknown') AS sector,
        CASE WHEN year(trade_date) <= 2007 THEN 'before'
             WHEN year(trade_date) <= 2009 THEN 'crisis' ELSE 'after' END AS regime
    FROM {valid_returns | positions} LEFT JOIN entities USING (entity_id)
), daily AS (
    SELECT regime, sector, trade_date, count(*) AS n, ln(1 + avg(earning)) AS log_return,
        list(entity_id) AS ids
    FROM held
    GROUP BY regime, sector, trade_date
    HAVING avg(earning) > -1
)
SELECT regime, sector, count(*) AS n_dates, sum(n)::BIGINT AS n_positions,
    list_unique(flatten(list(ids)))::BIGINT AS n_entities, 252 * avg(log_return) AS annual_return,
    CASE WHEN min(log_return) < max(log_return)
         THEN sqrt(252) * avg(log_return) / stddev_pop(log_return) END AS information_ratio
FROM daily
GROUP BY regime, sector
