WITH scored AS (
    SELECT * FROM {matched_forecasts} WHERE prediction IS NOT NULL AND outcome IS NOT NULL
), quotes AS (
    SELECT DISTINCT model_name, trade_date, entity_id,
        unnest(['test', 'valid', 'traded']) AS kind,
        unnest([signal, signal, prediction]) AS s, unnest([outcome, prediction, outcome]) AS t
    FROM scored
), daily AS (
    SELECT model_name, kind, trade_date, count(*) AS n, ln(1 + avg(earning)) AS log_return
    FROM (SELECT *, sign(s) * t AS earning FROM quotes) WHERE earning IS NOT NULL
    GROUP BY model_name, kind, trade_date
    HAVING avg(earning) > -1
), ratios AS (
    SELECT model_name, kind,
        CASE WHEN min(log_return) < max(log_return)
             THEN sqrt(252) * avg(log_return) / stddev_pop(log_return) END AS information_ratio
    FROM daily
    GROUP BY model_name, kind
), compared AS (
    SELECT model_name,
        max(information_ratio) FILTER (kind = 'test') AS ir_test,
        max(information_ratio) FILTER (kind = 'valid') AS ir_valid,
        max(information_ratio) FILTER (kind = 'traded') AS ir_traded
    FROM ratios
    GROUP BY model_name
)
SELECT *, ir_valid - ir_test AS overestimate
FROM (SELECT model_name, count(*) AS n_scored FROM scored GROUP BY model_name)
LEFT JOIN compared USING (model_name)
