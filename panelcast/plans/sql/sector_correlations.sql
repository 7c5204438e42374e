WITH daily AS (
    SELECT DISTINCT trade_date, sector, sector_return AS r, sector_return - market_return AS net
    FROM {sector_return_features}
)
SELECT year(a.trade_date)::INT AS year, a.sector AS sector_a, b.sector AS sector_b,
    count(*) AS n_dates,
    CASE WHEN count(a.r) >= 3 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
         THEN corr(a.r, b.r) END AS correlation,
    CASE WHEN count(a.net) >= 3 AND min(a.net) < max(a.net) AND min(b.net) < max(b.net)
         THEN corr(a.net, b.net) END AS excess_correlation
FROM daily AS a JOIN daily AS b ON a.trade_date = b.trade_date AND a.sector < b.sector
GROUP BY 1, 2, 3
