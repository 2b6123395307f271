-- The fit at a point is the largest, over starts up to it, of the least mean over ends from it on.
WITH {{binary_scores}},
points AS (
    SELECT model_name, score, count(*) AS n_examples, sum(true_class)::BIGINT AS n_positive,
           sum(count(*)) OVER rising AS seen, sum(sum(true_class)) OVER rising AS hits
    FROM scores GROUP BY model_name, score
    WINDOW rising AS (PARTITION BY model_name ORDER BY score)
),
stretches AS (
    SELECT z.*, min((z.hits - a.hits + a.n_positive) / (z.seen - a.seen + a.n_examples))
                    OVER (PARTITION BY a.model_name, a.score ORDER BY z.score DESC) AS least_mean
    FROM points a JOIN points z ON a.model_name = z.model_name AND a.score <= z.score
)
SELECT model_name, score, n_examples, n_positive, max(least_mean) AS calibrated FROM stretches GROUP BY ALL
