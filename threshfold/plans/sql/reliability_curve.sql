WITH {{binary_scores}},
cuts AS (
    SELECT model_name, quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM scores GROUP BY ALL
)
SELECT model_name, len([e FOR e IN edges IF e + 1e-15 < score])::INT AS bin_no, count(*) AS n_examples,
       avg(score) AS mean_score, avg(true_class) AS positive_rate
FROM scores JOIN cuts USING (model_name)
GROUP BY 1, 2
