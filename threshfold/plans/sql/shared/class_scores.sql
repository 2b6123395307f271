scored AS (
    SELECT DISTINCT example_id, model_name, true_class, logits, list_position(logits, list_max(logits)) - 1 AS guess
    FROM predictions
    WHERE task = 'multiclass' AND len(logits) = 5 AND len([z FOR z IN logits IF isfinite(z)]) = 5
),
labelled AS (SELECT * FROM scored WHERE true_class BETWEEN 0 AND 4)
