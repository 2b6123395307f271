WITH {{class_scores}},
classes AS (
    SELECT model_name, class_no, count_if(true_class = class_no) AS actual, count_if(guess = class_no) AS guessed,
           count_if(true_class = class_no AND guess = class_no) AS hits
    FROM (SELECT *, unnest(range(5)) AS class_no FROM labelled) GROUP BY ALL
),
macro AS (
    SELECT model_name, avg(if(hits = 0, 0, hits / guessed)) AS macro_precision,
           avg(if(hits = 0, 0, hits / actual)) AS macro_recall, avg(2 * hits / (actual + guessed)) AS macro_f1
    FROM classes WHERE actual + guessed > 0 GROUP BY ALL
),
overall AS (
    SELECT model_name, count(*) AS n_examples, avg((guess = true_class)::INT) AS accuracy,
           avg((len([z FOR z, i IN logits IF (-z, i) < (-logits[true_class + 1], true_class + 1)]) < 3)::INT)
               AS top3_accuracy,
           avg(ln(list_sum([exp(z - list_max(logits)) FOR z IN logits])) + list_max(logits) - logits[true_class + 1])
               AS log_loss
    FROM labelled GROUP BY model_name
)
SELECT * EXCLUDE log_loss, log_loss,
       (row_number() OVER (ORDER BY accuracy DESC, round(macro_f1, 12) DESC, model_name))::INT AS model_rank
FROM overall JOIN macro USING (model_name)
