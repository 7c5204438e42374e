WITH compounded AS (
    SELECT trade_date, avg_return, 100 * product(1 + avg_return) OVER (ORDER BY trade_date) AS equity
    FROM {daily_strategy_return}
    WHERE avg_return > -1
), peaked AS (
    SELECT *, greatest(100, max(equity) OVER (ORDER BY trade_date)) AS peak FROM compounded
)
SELECT *, (peak - equity) / peak AS drawdown,
    max((peak - equity) / peak) OVER (ORDER BY trade_date) AS worst_drawdown
FROM peaked
