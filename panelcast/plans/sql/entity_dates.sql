-- Each entity's own log return per date.
SELECT entity_id, trade_date, count(*) AS n, ln(1 + avg(earning)) AS log_return
FROM {valid_returns | positions}
GROUP BY entity_id, trade_date
HAVING avg(earning) > -1
