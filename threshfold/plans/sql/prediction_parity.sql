WITH {{class_scores}},
sized AS (SELECT *, count(*) OVER (PARTITION BY model_name) AS n FROM scored)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
       a.n - n_shared AS n_only_a, b.n - n_shared AS n_only_b, avg((a.guess = b.guess)::INT) AS label_agreement,
       max(list_max([abs(z - b.logits[i]) FOR z, i IN a.logits])) AS max_abs_diff,
       avg(list_avg([abs(z - b.logits[i]) FOR z, i IN a.logits])) AS mean_abs_diff
FROM sized a JOIN sized b ON a.example_id = b.example_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name, a.n, b.n
