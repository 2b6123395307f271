WITH {{class_scores}},
weights AS (SELECT *, [exp(z - list_max(logits)) FOR z IN logits] AS w, unnest(range(5))::INT AS class_no FROM labelled),
chances AS (
    SELECT model_name, class_no, true_class = class_no AS positive, round(w[class_no + 1] / list_sum(w), 9) AS p FROM weights
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM chances WINDOW rising AS (PARTITION BY model_name, class_no ORDER BY p)
),
areas AS (
    SELECT model_name, class_no, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
           (avg(mid_rank) FILTER (positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
    FROM ranked GROUP BY model_name, class_no
)
SELECT *, if(count(auc) OVER m = 5, avg(auc) OVER m, NULL) AS macro_auc FROM areas WINDOW m AS (PARTITION BY model_name)
