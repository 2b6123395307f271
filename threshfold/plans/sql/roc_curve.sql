WITH {{binary_scores}}
SELECT model_name, row_number() OVER falling AS point_no, score AS threshold,
       (sum(sum(true_class)) OVER falling)::BIGINT AS true_positives,
       (sum(sum(1 - true_class)) OVER falling)::BIGINT AS false_positives,
       true_positives / nullif(sum(sum(true_class)) OVER whole, 0) AS tpr,
       false_positives / nullif(sum(sum(1 - true_class)) OVER whole, 0) AS fpr
FROM scores
GROUP BY model_name, score
WINDOW whole AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY score DESC)
