WITH named AS (
    SELECT row_id, dayname(trade_date) AS day, (
        SELECT coalesce(list_sort(list(DISTINCT dayname(trade_date))), [])
        FROM daily_returns WHERE year(trade_date) BETWEEN 2010 AND 2013
    ) AS seen
    FROM daily_returns
)
SELECT row_id, day,
    ['day_' || name FOR name IN seen] AS column_names,
    [coalesce(name = day, false)::INT FOR name IN seen] AS flags
FROM named
