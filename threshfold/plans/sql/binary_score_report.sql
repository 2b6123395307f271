WITH {{binary_scores}},
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(true_class) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here
    FROM scores WINDOW rising AS (PARTITION BY model_name ORDER BY score)
)
SELECT model_name, count(*) AS n_examples, avg(true_class) AS base_rate,
       (avg(mid_rank) FILTER (true_class = 1) - (sum(true_class) + 1) / 2) / nullif(sum(1 - true_class), 0) AS roc_auc,
       avg(precision_here) FILTER (true_class = 1) AS average_precision,
       avg(-ln(greatest(if(true_class = 1, score, 1 - score), 1e-15))) AS log_loss,
       avg((score - true_class) ^ 2) AS brier,
       1 - brier / greatest(base_rate * (1 - base_rate), 1e-12) AS brier_skill
FROM ranked
GROUP BY model_name
