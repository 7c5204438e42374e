WITH kept AS (
    SELECT trade_date, entity_id, coalesce(sector, 'unknown') AS sector, t0_return
    FROM {first_reports} LEFT JOIN entities USING (entity_id)
    WHERE t0_return IS NOT NULL
)
SELECT *, count(*) OVER peers AS n_in_sector,
    avg(t0_return) OVER (PARTITION BY trade_date) AS market_return,
    avg(t0_return) OVER peers AS sector_return,
    t0_return - avg(t0_return) OVER peers AS excess_return
FROM kept
WINDOW peers AS (PARTITION BY trade_date, sector)
