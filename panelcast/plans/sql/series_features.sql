-- Every feature of each entity's series. The weights of the exponential sums grow with the row
-- number, so this statement holds for series of up to about 9,000 rows.
WITH lagged AS (
    SELECT *,
        row_number() OVER w AS place,
        (trade_date - lag(trade_date) OVER w)::INT AS delta_date,
        1 + t0_return AS t0_ratio,
        CASE WHEN 1 + t0_return > 0 THEN ln(1 + t0_return) END AS log_t0_return,
        lag(t0_return, 1) OVER w AS t0_return_1, lag(t0_return, 2) OVER w AS t0_return_2,
        lag(t0_return, 3) OVER w AS t0_return_3, lag(t0_return, 4) OVER w AS t0_return_4,
        lag(t0_return, 5) OVER w AS t0_return_5, lag(t0_return, 6) OVER w AS t0_return_6,
        lag(t0_return, 7) OVER w AS t0_return_7, lag(t0_return, 8) OVER w AS t0_return_8,
        lag(t0_return, 9) OVER w AS t0_return_9, lag(t0_return, 10) OVER w AS t0_return_10,
        lag(t0_return, 11) OVER w AS t0_return_11, lag(t0_return, 12) OVER w AS t0_return_12,
        lag(t0_return, 13) OVER w AS t0_return_13, lag(t0_return, 14) OVER w AS t0_return_14,
        lag(t0_return, 15) OVER w AS t0_return_15, lag(t0_return, 16) OVER w AS t0_return_16,
        lag(t0_return, 17) OVER w AS t0_return_17, lag(t0_return, 18) OVER w AS t0_return_18,
        lag(t0_return, 19) OVER w AS t0_return_19, lag(t0_return, 20) OVER w AS t0_return_20,
        lag(t0_return, 21) OVER w AS t0_return_21, lag(t0_return, 22) OVER w AS t0_return_22,
        lag(t0_return, 23) OVER w AS t0_return_23, lag(t0_return, 24) OVER w AS t0_return_24,
        lag(t0_return, 25) OVER w AS t0_return_25, lag(t0_return, 26) OVER w AS t0_return_26,
        lag(t0_return, 27) OVER w AS t0_return_27, lag(t0_return, 28) OVER w AS t0_return_28,
        lag(t0_return, 29) OVER w AS t0_return_29
    FROM $rows
    WINDOW w AS (PARTITION BY entity_id ORDER BY trade_date, row_id)
), priced AS (
    SELECT *,
        [t0_return, t0_return_1, t0_return_2, t0_return_3, t0_return_4, t0_return_5] AS r,
        CASE WHEN log_t0_return IS NOT NULL
             THEN 100 * exp(list_sum(list(log_t0_return) OVER w)) END AS price_est
    FROM lagged
    WINDOW w AS (PARTITION BY entity_id ORDER BY place)
), changed AS (
    SELECT *,
        price_est - lag(price_est) OVER (PARTITION BY entity_id ORDER BY place) AS change,
        pow(1 - 1 / 14, -place) AS weight_14,
        pow(1 - 1 / 28, -place) AS weight_28
    FROM priced
)
SELECT * EXCLUDE (r, change, weight_14, weight_28),
    year(trade_date)::INT AS year, dayname(trade_date) AS day, month(trade_date)::INT AS month,
    r[1] * r[2] AS ratio_0_1,
    r[1] * r[2] * r[3] AS ratio_0_2,
    r[1] * r[2] * r[3] * r[4] AS ratio_0_3,
    r[1] * r[2] * r[3] * r[4] * r[5] AS ratio_0_4,
    r[1] * r[2] * r[3] * r[4] * r[5] * r[6] AS ratio_0_5,
    avg(price_est) OVER band AS mean_price_est_14,
    stddev_samp(price_est) OVER band AS std_price_est_14,
    avg(price_est) OVER band + 2 * stddev_pop(price_est) OVER band AS upper_bb_price_est_14,
    avg(price_est) OVER band - 2 * stddev_pop(price_est) OVER band AS lower_bb_price_est_14,
    CASE WHEN first_value(price_est) OVER band IS NOT NULL
         THEN max(price_est) OVER band / min(price_est) OVER band - 1
    END AS drawdown_min_price_est_14,
    CASE WHEN first_value(price_est) OVER band IS NOT NULL
         THEN 1 - min(price_est) OVER band / max(price_est) OVER band
    END AS drawdown_max_price_est_14,
    CASE WHEN first_value(price_est) OVER band IS NOT NULL
         THEN 1 - price_est / max(price_est) OVER band END AS max_decrease_price_est_14,
    CASE WHEN first_value(price_est) OVER band IS NOT NULL
         THEN 1 - price_est / min(price_est) OVER band END AS min_decrease_price_est_14,
    100 * sum(greatest(change, 0) * weight_14) OVER w
        / nullif(sum(abs(change) * weight_14) OVER w, 0) AS rsi_price_est_14,
    100 * sum(greatest(change, 0) * weight_28) OVER w
        / nullif(sum(abs(change) * weight_28) OVER w, 0) AS rsi_price_est_28,
    coalesce(r[1] < r[2] AND r[2] < r[3] AND r[3] < r[4] AND r[4] < r[5] AND r[5] < r[6], false)::INT
        AS slow_invest_pace,
    coalesce(r[1] < 0 AND r[2] < 0 AND r[3] < 0, false)::INT AS downtrend_3d,
    coalesce(r[1] > 0 AND r[2] > 0 AND r[3] > 0, false)::INT AS uptrend_3d,
    list_min(r) AS min_t0_return_5d,
    list_max(r) AS max_t0_return_5d,
    list_avg(r) AS mean_t0_return_5d,
    list_var_samp(r) AS var_t0_return_5d,
    sum(t0_return * weight_14) OVER w
        / sum(weight_14) FILTER (t0_return IS NOT NULL) OVER w AS ewma_14,
    sum(t0_return * weight_28) OVER w
        / sum(weight_28) FILTER (t0_return IS NOT NULL) OVER w AS ewma_28
FROM changed
WINDOW w AS (PARTITION BY entity_id ORDER BY place), band AS (w ROWS 13 PRECEDING)
