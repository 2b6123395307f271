WITH {{class_scores}},
grid AS (SELECT DISTINCT model_name, unnest(range(25)) AS cell FROM labelled)
SELECT grid.model_name, (cell // 5)::INT AS true_class, (cell % 5)::INT AS predicted_class, count(example_id) AS n_examples
FROM grid LEFT JOIN labelled l ON l.model_name = grid.model_name AND cell = 5 * l.true_class + guess
GROUP BY 1, 2, 3
