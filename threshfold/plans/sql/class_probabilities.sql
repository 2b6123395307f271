WITH {{class_scores}},
weights AS (SELECT *, [exp(z - list_max(logits)) FOR z IN logits] AS w FROM scored)
SELECT example_id, model_name, guess::INT AS predicted, [x / list_sum(w) FOR x IN w] AS probabilities FROM weights
