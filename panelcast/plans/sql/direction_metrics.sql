WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY prob_up)
        + (count(*) OVER (PARTITION BY model_name, prob_up) - 1) / 2 AS mid_rank
    FROM {direction_calls}
)
SELECT model_name, count(*) AS n_scored, sum(went_up)::BIGINT AS n_up,
    avg((went_up = predicted_up)::INT) AS accuracy,
    coalesce(avg(went_up) FILTER (predicted_up = 1), 0) AS precision_score,
    (sum(mid_rank * went_up) - sum(went_up) * (sum(went_up) + 1) / 2)
        / nullif(sum(went_up) * sum(1 - went_up), 0) AS auc
FROM ranked
GROUP BY model_name
